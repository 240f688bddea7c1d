"""Corrections: the newest valid delivery of each fact replaces what the star holds.

Loads reject a delivery that repeats a stored fact, so a corrected figure can't
come in by them.  Here every row counts by itself: one bad row doesn't hold up
the others of its batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.functions.columns import leap_year
from vitalstar.operators import report as R
from vitalstar.sources.star_store import add_load
from vitalstar.sources.steps import write_and_read, write_new
from vitalstar.sources.tables import Star


@dataclass
class Merged:
    """The corrected star, and its facts with the ``batch_id`` that each comes from (null if stored before)."""

    star: Star
    facts: DataFrame


def row_faults(feed: DataFrame, star: Star) -> DataFrame:
    """The delivered rows with ``faults``, the sorted reasons why a row can't be a fact; empty if it can.

    ``not_null``: a fact column is missing.  ``domain``: another gender than the
    codes.  ``foreign_key``: an area or education code that isn't stored.
    ``state_name`` and ``education_label``: another name than the stored one.
    """
    def names(dim: DataFrame, code: str, name: str, into: str) -> DataFrame:
        return dim.groupBy(code).agg(F.collect_set(name).alias(into))

    def other(name: str, known: str) -> Column:
        return F.col(name).isNotNull() & F.col(known).isNotNull() & ~F.array_contains(known, F.col(name))

    missing = F.greatest(*[F.col(c).isNull() for c in M.FACT_COLUMNS])
    unknown = (F.col("state_abbreviation").isNotNull() & F.col("_states").isNull()) | (
        F.col("education_level_code").isNotNull() & F.col("_labels").isNull())
    faults = {
        "domain": F.col("gender").isNotNull() & ~F.col("gender").isin(*M.GENDER_CODES),
        "education_label": other("mother_education_level", "_labels"),
        "foreign_key": unknown,
        "not_null": missing,
        "state_name": other("state", "_states"),
    }
    return (
        feed.join(names(star.state, "state_abbreviation", "state", "_states"), "state_abbreviation", "left")
        .join(names(star.education, "education_level_code", "mother_education_level", "_labels"), "education_level_code", "left")
        .select(*feed.columns, F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in faults.items()])).alias("faults"))
    )


def newest_facts(rows: DataFrame) -> DataFrame:
    """Per fact key the row that arrived last: fact columns and ``batch_id``.

    Ties go to the greatest batch, then to the greatest measures, so neither the
    order of the rows nor repeated ones matter.
    """
    newest = F.max(F.struct("arrived_at", "batch_id", *M.MEASURES)).alias("newest")
    return rows.groupBy(*M.FACT_KEY).agg(newest).select(
        *M.FACT_KEY, *[F.col(f"newest.{m}") for m in M.MEASURES], "newest.batch_id")


def merge_facts(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The stored facts with the newest ones in their place or beside them.

    Stored facts are only probed for the delivered keys: while those are few,
    Spark broadcasts them and the stored facts stay where they lie.
    """
    kept = stored.select(*M.FACT_COLUMNS).join(newest.select(*M.FACT_KEY), M.FACT_KEY, "left_anti")
    return kept.withColumn("batch_id", F.lit(None).cast("bigint")).select(*newest.columns).unionByName(newest)


def merge_corrections(feed: DataFrame, star: Star, folder: str) -> Merged:
    """Bring the facts up to date from delivered rows; the corrected star goes to ``<folder>/star``.

    Years that the star lacks are added with their leap flag.  Rows that can't be
    facts go to ``<folder>/quarantine`` with their faults.  Merging the same
    rows into the corrected star changes nothing.
    """
    rows = row_faults(feed, star)
    newest = write_and_read(newest_facts(rows.filter(F.size("faults") == 0)), f"{folder}/newest")
    write_new(rows.filter(F.size("faults") > 0), f"{folder}/quarantine")
    facts = merge_facts(star.births, newest)
    new_years = newest.select("year").distinct().join(star.year, "year", "left_anti").select("year", leap_year("year").alias("leap"))
    corrected = Star(star.state, star.year.unionByName(new_years), star.education, facts.select(*M.FACT_COLUMNS))
    return Merged(add_load(f"{folder}/star", {}, corrected), facts)


def report_revisions(before: Star, after: Star) -> DataFrame:
    """Every figure that differs between the consolidated reports over all years of two stars.

    One row per line of the report and metric: ``year``, ``section``,
    ``member`` (the state's name, the gender's or education level's code, null
    for the year's total), ``metric``, ``value_before`` and ``value_after``.  A
    line that only one report has gives its values against nulls.
    """
    def figures(star: Star, value: str) -> DataFrame:
        lines = R.report_lines(star, R.all_years(star))
        values = [F.col(m).cast("decimal(22,3)").alias(m) for m in M.METRIC_COLUMNS]
        return lines.select("year", "section", "member", *values).unpivot(
            ["year", "section", "member"], M.METRIC_COLUMNS, "metric", value).filter(F.col(value).isNotNull())

    old, new = figures(before, "value_before").alias("b"), figures(after, "value_after").alias("a")
    key = ["year", "section", "member", "metric"]
    same_line = F.lit(True)
    for name in key:
        same_line = same_line & F.col(f"b.{name}").eqNullSafe(F.col(f"a.{name}"))
    return old.join(new, same_line, "full").filter(~F.col("value_before").eqNullSafe(F.col("value_after"))).select(
        *[F.coalesce(f"b.{name}", f"a.{name}").alias(name) for name in key], "value_before", "value_after")


def _each_year(since: Column, until: Column) -> Column:
    """The calendar years from ``since`` to ``until``; none if they are the wrong way round."""
    return F.when(since <= until, F.sequence(since, until))


def report_vintages(feed: DataFrame, star: Star, folder: str) -> DataFrame:
    """The consolidated report as it stood at the end of each calendar year (UTC) of deliveries.

    Each report is over the star as ``merge_corrections`` would leave it with
    the rows that had arrived by then; ``as_of_year`` tells them apart.  A fact
    is kept once for each span of years in which it was the newest, and all
    reports come from one aggregate.  Without deliveries there is no report.
    """
    schema = ["as_of_year", *M.REPORT_COLUMNS]
    first, last = feed.agg(F.min(F.year("arrived_at")), F.max(F.year("arrived_at"))).first()
    if first is None:
        return R.consolidated_report(star, 0, weight=R.WIDE_WEIGHT).withColumn("as_of_year", F.lit(0)).select(*schema)
    rows = row_faults(feed, star).filter(F.size("faults") == 0)
    newest = write_and_read(
        rows.groupBy(*M.FACT_KEY, F.year("arrived_at").alias("since")).agg(
            F.max(F.struct("arrived_at", "batch_id", *M.MEASURES)).alias("newest"))
        .select(*M.FACT_KEY, *[F.col(f"newest.{m}") for m in M.MEASURES], "since"), f"{folder}/newest-by-year")
    stored = star.births.select(*M.FACT_COLUMNS, F.lit(first - 1).alias("since"))
    next_one = F.lead("since", 1, last + 1).over(Window.partitionBy(*M.FACT_KEY).orderBy("since"))
    facts = stored.unionByName(newest).withColumn("until", next_one - 1).select(
        *M.FACT_COLUMNS, F.explode(_each_year(F.greatest("since", F.lit(first)), F.col("until"))).alias("as_of_year"))

    # The report knows one year column, so each year of each report gets a number of its own.
    known = star.year.select("year", F.lit(first).alias("since")).unionByName(newest.select("year", "since"))
    years = known.groupBy("year").agg(F.min("since").alias("since")).select(
        "year", F.explode(_each_year(F.col("since"), F.lit(last))).alias("as_of_year"))
    # One row per year and report: tiny, so numbering them in one task is fine.
    numbers = write_and_read(years.withColumn("number", F.row_number().over(Window.orderBy("as_of_year", "year"))), f"{folder}/years")
    numbered = facts.join(numbers, ["as_of_year", "year"]).withColumn("year", F.col("number")).select(*M.FACT_COLUMNS)
    only = numbers.select(F.col("number").alias("year"))
    report = R.report_from_wide(R.star_view(Star(star.state, only, star.education, numbered)), only, weight=R.WIDE_WEIGHT)
    return report.withColumnRenamed("year", "number").join(numbers, "number").select(*schema)
