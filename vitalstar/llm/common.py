"""Helpers shared by the corpus operators: staging, text splitting and span digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar.session import work_folder
from vitalstar.sources.tables import read_table

#: What separates words: space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Span = tuple[str, int, int]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, folder, "documents")


#: Whether Spark deletes a query's shuffle files when it ends, not only when the driver next collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, job: str, free: bool = False) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    The written table cuts the lineage: losing an executor later costs no
    recomputation, and a result that is used twice is computed once.  With
    ``free`` the shuffle files behind it are deleted as soon as it is written.
    """
    spark, folder = df.sparkSession, work_folder(df.sparkSession, job)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true" if free else before)
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(folder)


def utf8(text: str | None) -> bytes:
    """The text as bytes; null is the empty text."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def join_spans(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def ordered_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Spans by start, then by the position of their kind in ``kinds`` (others after them, by name)."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s[1], rank.get(s[0], len(rank)), s[0], s[2]))


def sha256_text(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column(df: DataFrame, name: str):
    """The column of that exact name, also where the name holds dots."""
    return F.col("`" + name.replace("`", "``") + "`") if name in df.columns else F.col(name)
