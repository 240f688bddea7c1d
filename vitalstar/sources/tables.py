"""Readers for the stored star tables, the wide-row feed and landed CSV lines.

Every table lives as ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames; Catalyst pushes filters and column selections into the Parquet
scan, so callers should select and filter rather than pre-load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitalstar import model as M


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered wide rows with their batch id and arrival time."""
    return read_table(spark, folder, M.FEED_TABLE)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files as one row per physical line."""
    return read_table(spark, folder, M.CSV_LINES_TABLE)


@dataclass(frozen=True)
class Star:
    """The four stored tables of the star: three dimensions and the facts."""

    state: DataFrame
    year: DataFrame
    education: DataFrame
    births: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            M.STATE_TABLE: self.state,
            M.YEAR_TABLE: self.year,
            M.EDUCATION_TABLE: self.education,
            M.FACT_TABLE: self.births,
        }


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the four star tables stored in ``folder``."""
    return Star(*[spark.read.schema(schema).parquet(table_path(folder, name))
                  for name, schema in M.STAR_SCHEMAS.items()])


def empty_star(spark: SparkSession) -> Star:
    """A star with four empty, typed tables (before the first load)."""
    def empty(schema):
        return spark.createDataFrame([], schema)

    return Star(empty(M.STATE_SCHEMA), empty(M.YEAR_SCHEMA),
                empty(M.EDUCATION_SCHEMA), empty(M.FACT_SCHEMA))
