"""The seven report metrics, as mergeable partial aggregates.

A metric record is: births summed; mean, least and greatest mother's age as
whole years; mean, least and greatest birth weight in kilograms to three
places.  Means are plain (unweighted) means of the per-row averages, nulls are
ignored, and every value is rounded once, from the exact value, with halves
going away from zero.

Spark's ``avg`` on decimals rounds its result to a fixed scale before any later
rounding, which can turn 28.4999 into 28.5 and then into 29.  To stay exact we
carry integer sums of the values in tenths and integer counts, and round with
integer arithmetic at the end.

The work is split in two steps so that it can be pre-aggregated anywhere:
``partial_aggs`` turns rows into sums, counts, minima and maxima;
``merge_aggs`` combines partial rows (for roll-ups, streaming state or
incremental loads); ``finish_metrics`` turns a partial row into the metrics.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AGE = "mother_average_age"
WEIGHT = "average_birth_weight"

# Names of the partial-aggregate columns.
PARTIAL_COLUMNS = [
    "p_births",
    "p_age_sum10", "p_age_n", "p_age_min", "p_age_max",
    "p_w_sum10", "p_w_n", "p_w_min", "p_w_max",
]


def _milli() -> Column:
    """The exact decimal 0.001 (grams to kilograms)."""
    return F.lit(Decimal("0.001"))


def _tenths(c: Column) -> Column:
    """A one-decimal value as an exact integer count of tenths."""
    return (c * F.lit(10)).cast("bigint")


def partial_aggs() -> list[Column]:
    """Aggregate expressions that turn wide or fact rows into partial metrics."""
    age = F.col(AGE)
    w = F.col(WEIGHT)
    return [
        F.sum(F.col("births").cast("bigint")).alias("p_births"),
        F.sum(_tenths(age)).alias("p_age_sum10"),
        F.count(age).alias("p_age_n"),
        F.min(age).alias("p_age_min"),
        F.max(age).alias("p_age_max"),
        F.sum(_tenths(w)).alias("p_w_sum10"),
        F.count(w).alias("p_w_n"),
        F.min(w).alias("p_w_min"),
        F.max(w).alias("p_w_max"),
    ]


def merge_aggs() -> list[Column]:
    """Aggregate expressions that combine partial rows into one partial row."""
    return [
        F.sum("p_births").alias("p_births"),
        F.sum("p_age_sum10").alias("p_age_sum10"),
        F.sum("p_age_n").alias("p_age_n"),
        F.min("p_age_min").alias("p_age_min"),
        F.max("p_age_max").alias("p_age_max"),
        F.sum("p_w_sum10").alias("p_w_sum10"),
        F.sum("p_w_n").alias("p_w_n"),
        F.min("p_w_min").alias("p_w_min"),
        F.max("p_w_max").alias("p_w_max"),
    ]


def rounded_ratio(num: str, den: str) -> Column:
    """``num / den`` rounded to an integer, halves away from zero; null when den is 0.

    Both arguments are SQL expressions of integer type and ``den`` is never
    negative.  Computes ``(2*|num| + den) div (2*den)`` in 64-bit integers and
    restores the sign, so no fractional value is ever formed.
    """
    return F.expr(
        f"CASE WHEN ({den}) > 0 THEN (CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) "
        f"* ((2 * abs({num}) + ({den})) div (2 * ({den}))) END"
    ).cast("bigint")


def finish_metrics(kg: str = "decimal(4,3)") -> list[Column]:
    """Select expressions that turn a partial row into the seven metrics.

    ``kg`` is the type of the weights; with its default, one of 10 kg or more is an error.
    """
    age_mean = rounded_ratio("p_age_sum10", "p_age_n * 10")
    # Mean weight in whole grams, then kilograms with three decimals.
    w_mean_g = rounded_ratio("p_w_sum10", "p_w_n * 10")
    return [
        F.col("p_births").cast("bigint").alias("births"),
        age_mean.cast("int").alias("avg_mother_average_age"),
        F.round(F.col("p_age_min"), 0).cast("int").alias("min_mother_average_age"),
        F.round(F.col("p_age_max"), 0).cast("int").alias("max_mother_average_age"),
        (w_mean_g.cast("decimal(10,0)") * _milli()).cast(kg)
        .alias("avg_average_birth_weight"),
        (F.round(F.col("p_w_min"), 0) * _milli()).cast(kg)
        .alias("min_average_birth_weight"),
        (F.round(F.col("p_w_max"), 0) * _milli()).cast(kg)
        .alias("max_average_birth_weight"),
    ]
