"""Tables that a job writes on its way, found again by a run that goes on where the last one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    hadoop_path, fs = _file_system(spark, path)
    fs.create(hadoop_path, False).close()


def write_new(df: DataFrame, path: str) -> str:
    """Write ``df`` to ``path`` and return where it lies.

    Nothing is written over: if a run that stopped has left ``path`` behind, the
    table goes beside it, to ``path.2`` and so on (see ``finished``).
    """
    target, n = path, 1
    while exists(df.sparkSession, target):
        n += 1
        target = f"{path}.{n}"
    df.write.parquet(target)
    return target


def finished(spark: SparkSession, path: str) -> str | None:
    """Where the last whole table lies that ``write_new`` wrote for ``path``; None without one."""
    last, target, n = None, path, 1
    while exists(spark, target):
        if exists(spark, f"{target}/_SUCCESS"):
            last = target
        n += 1
        target = f"{path}.{n}"
    return last


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written for ``path``; what an earlier run has left there stays as it is."""
    return df.sparkSession.read.schema(df.schema).parquet(write_new(df, path))
