"""Dimension members: what delivered rows would add, and lookups against stored members.

All comparisons are exact (case and spaces count).  Each operator aggregates
the delivered rows by code first (map-side partial aggregation), so a code
carried by a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.functions.columns import code_text, leap_year


def new_states(rows: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Non-null area codes the stored table lacks, with their greatest non-null name."""
    return (
        rows.filter(F.col("state_abbreviation").isNotNull())
        .groupBy("state_abbreviation").agg(F.max("state").alias("state"))
        .join(state_dim.select("state_abbreviation"), "state_abbreviation", "left_anti")
    )


def new_years(rows: DataFrame, year_dim: DataFrame) -> DataFrame:
    """Non-null years the stored table lacks, with their Gregorian leap flag."""
    return (
        rows.filter(F.col("year").isNotNull()).select("year").distinct()
        .join(year_dim.select("year"), "year", "left_anti")
        .select(F.col("year").cast("int"), leap_year("year").alias("leap"))
    )


def new_education_levels(rows: DataFrame, education_dim: DataFrame) -> DataFrame:
    """Non-null education codes the stored table lacks, with their greatest non-null label."""
    return (
        rows.filter(F.col("education_level_code").isNotNull())
        .groupBy("education_level_code").agg(F.max("mother_education_level").alias("mother_education_level"))
        .join(education_dim.select("education_level_code"), "education_level_code", "left_anti")
    )


def fact_rows(rows: DataFrame) -> DataFrame:
    """Wide rows projected onto the fact columns; nothing dropped or merged."""
    return rows.select(*M.FACT_COLUMNS)


def _pairs(rows: DataFrame, dim_name: str, code: str, name: str) -> DataFrame:
    return (
        rows.filter(F.col(code).isNotNull())
        .groupBy(code, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(dim_name).alias("dimension"), F.col(code).alias("_code"),
                F.col(name).alias("incoming"), "rows")
    )


def lookup_existing(rows: DataFrame, state_dim: DataFrame, education_dim: DataFrame) -> DataFrame:
    """Delivered (code, name) pairs whose code is stored, with the stored name.

    ``matches`` tells whether the incoming name equals the stored one (null
    when the incoming name is null).
    """
    def one(dim_name, dim, code, name):
        stored = dim.select(F.col(code).alias("_code"), F.col(name).alias("stored"))
        return (
            _pairs(rows, dim_name, code, name).join(stored, "_code")
            .select("dimension", code_text("_code").alias("code"), "incoming", "stored",
                    (F.col("incoming") == F.col("stored")).alias("matches"), "rows")
        )

    return one(M.STATE_DIM, state_dim, "state_abbreviation", "state").unionByName(
        one(M.EDUCATION_DIM, education_dim, "education_level_code", "mother_education_level"))


def lookup_missing(rows: DataFrame, state_dim: DataFrame, year_dim: DataFrame,
                   education_dim: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Delivered codes absent from their stored table, with rows and distinct batches."""
    def one(dim_name, dim, code):
        return (
            rows.filter(F.col(code).isNotNull())
            .groupBy(code).agg(F.count(F.lit(1)).alias("rows"),
                               F.countDistinct(batch).alias("batches"))
            .join(dim.select(code).distinct(), code, "left_anti")
            .select(F.lit(dim_name).alias("dimension"), code_text(code).alias("code"),
                    "rows", "batches")
        )

    return (
        one(M.STATE_DIM, state_dim, "state_abbreviation")
        .unionByName(one(M.YEAR_DIM, year_dim, "year"))
        .unionByName(one(M.EDUCATION_DIM, education_dim, "education_level_code"))
    )


def lookup_label(rows: DataFrame, education_dim: DataFrame) -> DataFrame:
    """The stored label of each delivered education code (null when not stored)."""
    codes = rows.filter(F.col("education_level_code").isNotNull()).select("education_level_code").distinct()
    return codes.join(education_dim.select("education_level_code", "mother_education_level"),
                      "education_level_code", "left")
