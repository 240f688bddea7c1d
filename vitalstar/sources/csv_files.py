"""CSV files on disk: read as landed lines, and written from wide rows in the same format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vitalstar import model as M

#: Spark lists many folders with a task for each, up to this setting; starting a task takes longer than listing a folder.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _text_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files under ``path``, which a few tasks for each core list."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.option("lineSep", "\n").text(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files under ``path`` (a file, folder or glob): source_file, line_no, landed_at, line.

    A file landed when it was last changed.  Large files are read in blocks by
    many tasks; each block's lines are counted first, so that every line gets
    its number in the file without bringing a file into one task.  A quoted
    field may not contain a line break.
    """
    raw = _text_files(spark, path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("id"))
    blocks = raw.groupBy("source_file", "block").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(W.partitionBy("source_file").orderBy("block")) - F.col("n")
    return raw.join(blocks.withColumn("before", before), ["source_file", "block"]).select(
        "source_file", (F.col("before") + F.col("id") - F.col("first_id") + 1).cast("int").alias("line_no"),
        "landed_at", "line").select(*M.CSV_LINES_SCHEMA.names)


def _csv_field(name: str) -> Column:
    """A field as its file shows it: quoted only where its text needs that, nothing for null."""
    text = F.col(name).cast("string")
    if name not in M.TEXT_LIMITS:
        return F.coalesce(text, F.lit(""))
    needs_quotes = (text == "") | text.rlike('[,"\\r\\n]')
    return F.coalesce(F.when(needs_quotes, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text), F.lit(""))


def csv_lines_by_year(wide: DataFrame) -> DataFrame:
    """Wide rows as the lines of one CSV file per year, header first: ``year``, ``line_no``, ``line``.

    Lines are ordered by area code, education code, gender and name.  A year has
    at most one row per area, education level and gender, so each file is small.
    """
    order = W.partitionBy("year").orderBy("state_abbreviation", "education_level_code", "gender", "state")
    rows = wide.select("year", (F.row_number().over(order) + 1).alias("line_no"),
                       F.concat_ws(",", *map(_csv_field, M.WIDE_COLUMNS)).alias("line"))
    header = wide.select("year").distinct().select("year", F.lit(1).alias("line_no"), F.lit(",".join(M.WIDE_COLUMNS)).alias("line"))
    return header.unionByName(rows)


def write_csv_files(lines: DataFrame, path: str) -> None:
    """Write each year's lines, in order, to a file of its own in ``<path>/year=...``, new folders."""
    lines.repartition("year").sortWithinPartitions("year", "line_no").select("year", "line").write.partitionBy("year").text(path)
