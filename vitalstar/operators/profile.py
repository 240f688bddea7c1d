"""Profiles of the delivered feed: batches, repeated keys, arrival of years, gender labels.

These describe the data as delivered (repeats, resends and dirty values
included) and size the load and streaming jobs: how late years arrive, how
often a fact key is resent and with what corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.functions.columns import decode_gender, leap_year


#: Rows that one task takes when rows are dealt out to be counted.
TASK_ROWS = 250_000


def batch_summary(feed: DataFrame) -> DataFrame:
    """Per batch: rows, repeated rows, distinct complete fact keys, year range and births.

    Rows are dealt out once by batch and fact key, to as many tasks as their
    number asks for.  Repeated rows and keys then meet in one task, which holds
    a bounded number of them, and a large batch is spread over many tasks.
    """
    tasks = max(int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")), feed.count() // TASK_ROWS)
    key = ["batch_id", *M.FACT_KEY]
    dealt = feed.filter(F.col("batch_id").isNotNull()).select("batch_id", "arrived_at", *M.WIDE_COLUMNS).repartition(tasks, *key)
    distinct_rows = dealt.groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("n"))
    keys = distinct_rows.groupBy(*key).agg(
        F.min("arrived_at").alias("arrived_at"),
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.sum(F.col("births").cast("bigint") * F.col("n")).alias("births"),
    )
    complete = F.col("state_abbreviation").isNotNull() & F.col("year").isNotNull() \
        & F.col("education_level_code").isNotNull() & F.col("gender").isNotNull()
    return keys.groupBy("batch_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.sum("rows").alias("rows"),
        F.sum("repeated_rows").alias("repeated_rows"),
        F.count_if(complete).alias("distinct_keys"),
        F.min("year").cast("int").alias("min_year"),
        F.max("year").cast("int").alias("max_year"),
        F.sum("births").alias("births"),
    )


def duplicate_fact_groups(feed: DataFrame) -> DataFrame:
    """Complete fact keys delivered in two or more batches, and whether births disagree."""
    complete = feed.filter(
        F.col("state_abbreviation").isNotNull() & F.col("year").isNotNull()
        & F.col("education_level_code").isNotNull() & F.col("gender").isNotNull())
    return (
        complete.groupBy(*M.FACT_KEY).agg(
            F.countDistinct("batch_id").alias("batches"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("births").alias("births_values"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("batches") >= 2)
    )


def year_arrival_profile(feed: DataFrame) -> DataFrame:
    """Per non-null year: batches, rows, and first and last arrival of its rows."""
    return (
        feed.filter(F.col("year").isNotNull()).groupBy("year").agg(
            F.countDistinct("batch_id").alias("batches"),
            F.count(F.lit(1)).alias("rows"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .select(F.col("year").cast("int"), "batches", "rows", "first_arrived_at", "last_arrived_at")
    )


def gender_labels(feed: DataFrame) -> DataFrame:
    """Each distinct gender value (null included) with its display label and rows."""
    return (
        feed.groupBy("gender").agg(F.count(F.lit(1)).alias("rows"))
        .select("gender", decode_gender("gender").alias("gender_label"), "rows")
    )


def year_leap_flags(feed: DataFrame) -> DataFrame:
    """Each distinct year value (null included) with its Gregorian leap flag."""
    return feed.select("year").distinct().select(F.col("year").cast("int"), leap_year("year").alias("leap"))


def cell_coverage(view: DataFrame, years: DataFrame) -> DataFrame:
    """Per stored year: how complete its grid of (area, education level, gender) cells is.

    ``view`` is the wide view of the star.  Expected cells are the areas,
    education levels and genders present that year multiplied together;
    missing cells are expected minus the cells that have a fact.  Years
    without facts report zeros.  One aggregate per year, partial first, so a
    large year costs no more than a small one.
    """
    per_year = view.groupBy("year").agg(
        F.countDistinct("state_abbreviation").alias("states"),
        F.countDistinct("education_level_code").alias("education_levels"),
        F.countDistinct("gender").alias("genders"),
        F.countDistinct("state_abbreviation", "education_level_code", "gender").alias("cells"),
    )
    out = years.select(F.col("year").cast("int")).join(per_year, "year", "left").fillna(
        0, ["states", "education_levels", "genders", "cells"])
    expected = F.col("states") * F.col("education_levels") * F.col("genders")
    return out.select(
        "year", F.col("states").cast("bigint"), F.col("education_levels").cast("bigint"),
        F.col("genders").cast("bigint"), F.col("cells").cast("bigint"),
        expected.cast("bigint").alias("expected_cells"),
        (expected - F.col("cells")).cast("bigint").alias("missing_cells"),
    )
