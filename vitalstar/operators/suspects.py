"""Delivered figures far off their own series, which the load rules let through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstar import model as M

#: A series is one measure of one area, education level and gender, over all years.
SERIES = ["state_abbreviation", "education_level_code", "gender"]
FIGURE = "decimal(14,3)"


def double_medians(counts: DataFrame, group: list[str], value: str, into: str) -> DataFrame:
    """Per group ``into``, the sum of its middle two values (twice their exact median), and ``total``, their number.

    ``counts`` holds each distinct ``value`` of a group once, with ``n``, how often it occurs.
    """
    own = Window.partitionBy(*group)
    ranked = counts.withColumn("total", F.sum("n").over(own)).withColumn(
        "upto", F.sum("n").over(own.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    def holds(rank: str) -> Column:
        return F.expr(f"int(upto - n < {rank} AND {rank} <= upto)")

    middle = F.col(value) * (holds("(total + 1) div 2") + holds("total div 2 + 1"))
    return ranked.groupBy(*group).agg(F.sum(middle).alias(into), F.max("total").alias("total"))


def suspect_figures(feed: DataFrame, times: int = 10, least: int = 10) -> DataFrame:
    """One row per delivered row and measure that lies over ``times`` the series' spread from its median.

    The spread is the median distance from the median.  Series of fewer than
    ``least`` values have no suspects; rows with a null in a series column
    belong to none.  Distinct values are counted first, so a series that most
    rows belong to stays small, and all is decided in integers.
    """
    group = [*SERIES, "measure"]
    tenths = [(F.col(m) * 10).cast("bigint").alias(m) for m in M.MEASURES]
    counts = feed.dropna(subset=SERIES).select(*SERIES, *tenths).unpivot(
        SERIES, M.MEASURES, "measure", "tenths").filter(F.col("tenths").isNotNull()).groupBy(
        *group, "tenths").agg(F.count(F.lit(1)).alias("n"))
    # In twentieths: twice a value in tenths, and twice the median of tenths.
    medians = double_medians(counts, group, "tenths", "median").filter(F.col("total") >= least).drop("total")
    distances = counts.join(medians, group).groupBy(
        *group, "median", F.abs(F.col("tenths") * 2 - F.col("median")).alias("distance")).agg(F.sum("n").alias("n"))
    # In fortieths: twice the median of twentieths.
    spreads = double_medians(distances, [*group, "median"], "distance", "spread")
    series = spreads.groupBy(*SERIES).pivot("measure", M.MEASURES).agg(F.first(F.struct("median", "spread")))
    rows = feed.join(series.withColumnsRenamed({m: f"{m}_series" for m in M.MEASURES}), SERIES)

    def suspect(measure: str) -> Column:
        median, spread = F.col(f"{measure}_series.median"), F.col(f"{measure}_series.spread")
        distance = F.abs((F.col(measure) * 20).cast("bigint") - median)
        return F.when(distance * 2 > spread * times, F.struct(
            F.lit(measure).alias("measure"), F.col(measure).cast(FIGURE).alias("value"),
            (median.cast("decimal(16,0)") / 20).cast(FIGURE).alias("median"),
            (spread.cast("decimal(16,0)") / 40).cast(FIGURE).alias("spread")))

    return rows.withColumn("s", F.explode(F.array_compact(F.array(*[suspect(m) for m in M.MEASURES])))).select(
        "batch_id", "arrived_at", *M.FACT_KEY, "s.*")
