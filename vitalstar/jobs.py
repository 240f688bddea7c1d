"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the tables as ``<name>.parquet`` (see ``vitalstar.model``).
Jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder and return DataFrames read back from what they wrote.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.operators import members as MB
from vitalstar.operators import profile as P
from vitalstar.operators import quality as Q
from vitalstar.operators import repair, suspects
from vitalstar.operators import report as R
from vitalstar.plans import corrections as K
from vitalstar.plans import loads as L
from vitalstar.plans import render as RT
from vitalstar.plans import sql as SQ
from vitalstar.plans import withdrawals
from vitalstar.session import work_folder
from vitalstar.sources import csv_lines as C
from vitalstar.sources.csv_files import csv_lines_by_year, read_csv_files, write_csv_files
from vitalstar.sources.star_store import open_star
from vitalstar.sources.tables import empty_star, read_csv_lines, read_feed, read_star


# --------------------------------------------------------------------------- report over the star

def consolidated_report(spark: SparkSession, folder: str, n=M.DEFAULT_REPORT_YEARS) -> DataFrame:
    """Flagship yearly report over the stored star for the first ``n`` years."""
    return R.consolidated_report(read_star(spark, folder), n)


def report_years_with_data(spark: SparkSession, folder: str, n=M.DEFAULT_REPORT_YEARS) -> DataFrame:
    """Flagship report that leaves out years without facts."""
    return R.report_years_with_data(read_star(spark, folder), n)


def concat_sections(spark: SparkSession, folder: str, n=M.DEFAULT_REPORT_YEARS) -> DataFrame:
    """The report stacked from the four per-section queries."""
    return R.concat_sections(read_star(spark, folder), n)


def _first_year(spark: SparkSession, folder: str):
    star = read_star(spark, folder)
    return star, R.year_bounds(star.year).first()["min_year"]


def report_states(spark: SparkSession, folder: str, year=None) -> DataFrame:
    """State section for one year (default: the earliest stored year)."""
    star, first = _first_year(spark, folder)
    return R.report_states(star, first if year is None else year)


def report_gender(spark: SparkSession, folder: str, year=None) -> DataFrame:
    """Gender section for one year (default: the earliest stored year)."""
    star, first = _first_year(spark, folder)
    return R.report_gender(star, first if year is None else year)


def report_education(spark: SparkSession, folder: str, year=None) -> DataFrame:
    """Education section for one year, ordered by label (default: earliest year)."""
    star, first = _first_year(spark, folder)
    return R.report_education(star, first if year is None else year)


def report_education_by_code(spark: SparkSession, folder: str, year=None) -> DataFrame:
    """Education section for one year, ordered by code ascending."""
    star, first = _first_year(spark, folder)
    return R.report_education(star, first if year is None else year, order="code")


def report_year_total(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics over all facts of each stored year."""
    return R.report_year_total(read_star(spark, folder))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows rebuilt from the star, registered as the view ``us_births_view``."""
    return R.register_star_view(read_star(spark, folder))


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest stored year."""
    return R.year_bounds(read_star(spark, folder).year)


def first_n_years(spark: SparkSession, folder: str, n=M.DEFAULT_REPORT_YEARS) -> DataFrame:
    """The report's year rows: n calendar years from the earliest, capped at the latest."""
    return R.first_n_years(read_star(spark, folder).year, n)


def filter_year_range(spark: SparkSession, folder: str, *bounds) -> DataFrame:
    """Stored years in the inclusive range ``lo, hi``; without bounds the whole stored range.

    A null bound gives no rows.
    """
    years = read_star(spark, folder).year
    lo, hi = bounds or R.year_bounds(years).first()
    return R.filter_year_range(years, lo, hi)


def years_with_data(spark: SparkSession, folder: str) -> DataFrame:
    """Stored years with at least one stored fact."""
    return R.years_with_data(read_star(spark, folder))


def having_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """State-years whose births exceed the threshold."""
    return R.having_threshold(read_star(spark, folder))


def first_row_label(spark: SparkSession, folder: str) -> DataFrame:
    """Year-or-dashes prefix for the state rows of the text report."""
    return R.first_row_label(read_star(spark, folder))


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Gender and stated education members present in each year."""
    return R.distinct_members(read_star(spark, folder))


# --------------------------------------------------------------------------- report over the feed

def feed_consolidated_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report straight over the delivered wide rows, every year they hold."""
    return R.feed_consolidated_report(read_feed(spark, folder))


def feed_report_by_area_code(spark: SparkSession, folder: str) -> DataFrame:
    """The report over the delivered wide rows with areas known by code, so that a renamed area stays one member."""
    return R.feed_consolidated_report(read_feed(spark, folder).withColumn("state", F.col("state_abbreviation")))


def metric_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The seven metrics for every delivered (area code, year)."""
    return R.metric_bundle(read_feed(spark, folder).select(*M.WIDE_COLUMNS))


# --------------------------------------------------------------------------- checks of delivered rows

def _wide_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder).select("batch_id", "arrived_at", *M.WIDE_COLUMNS)


def check_batch_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered batch and broken load rule: offending rows (each batch alone)."""
    star = read_star(spark, folder)
    return Q.batch_violations(_wide_feed(spark, folder), ["batch_id"], star.state, star.education,
                              star.births)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and wide column: rows whose null offends."""
    star = read_star(spark, folder)
    return Q.not_null_counts(_wide_feed(spark, folder), ["batch_id"], star.state, star.education)


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: gender values outside M and F, with their rows."""
    return Q.domain_violations(_wide_feed(spark, folder), ["batch_id"])


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys repeated in a batch or already stored."""
    star = read_star(spark, folder)
    return Q.primary_key_violations(_wide_feed(spark, folder), ["batch_id"], star.births).select(
        "batch_id", *M.FACT_KEY, "rows", "stored")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Names and labels held by two or more codes, stored or delivered."""
    star = read_star(spark, folder)
    return Q.unique_conflicts(_wide_feed(spark, folder), star.state, star.education)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts missing a dimension member, one row per missing dimension."""
    star = read_star(spark, folder)
    return Q.foreign_key_violations(star.births, star.state, star.year, star.education)


def check_state_name(spark: SparkSession, folder: str) -> DataFrame:
    """Area codes arriving with another name than the stored one, or several when new."""
    star = read_star(spark, folder)
    return Q.name_conflicts(_wide_feed(spark, folder), star.state, "state_abbreviation", "state",
                            "previous_state")


def check_education_label(spark: SparkSession, folder: str) -> DataFrame:
    """Education codes arriving with another label than the stored one, or several when new."""
    star = read_star(spark, folder)
    return Q.name_conflicts(_wide_feed(spark, folder), star.education, "education_level_code",
                            "mother_education_level", "previous_label")


def audit_stored_star(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity audit of the stored star tables."""
    star = read_star(spark, folder)
    return Q.audit_star(star.state, star.year, star.education, star.births)


def quarantine_invalid_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows of batches breaking any load rule, with the batch's sorted rules.

    Clean rows go to ``<out>/clean`` and quarantined rows to ``<out>/quarantine``;
    folders that exist are an error, never replaced.
    """
    out = out or work_folder(spark, "quarantine")
    star = read_star(spark, folder)
    feed = read_feed(spark, folder)
    rules = (
        Q.batch_rules_broken(_wide_feed(spark, folder), ["batch_id"], star.state, star.education, star.births)
        .filter(F.size("rules") > 0)
    )
    # Kept between the two writes, so that the batches are judged and met with their rules once.
    judged = feed.join(rules, "batch_id", "left").select(*feed.columns, "rules").persist(StorageLevel.DISK_ONLY)
    judged.filter(F.col("rules").isNull()).drop("rules").write.parquet(f"{out}/clean")
    judged.filter(F.col("rules").isNotNull()).write.parquet(f"{out}/quarantine")
    judged.unpersist()
    return spark.read.parquet(f"{out}/quarantine")


# --------------------------------------------------------------------------- landed CSV files

def csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files parsed into wide-row fields by position."""
    return C.csv_import(read_csv_lines(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Landed fields that do not parse as their column type or break its limits."""
    return C.type_violations(C.csv_import(read_csv_lines(spark, folder)))


def csv_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed landed lines as typed wide rows."""
    return C.typed_rows(C.csv_import(read_csv_lines(spark, folder)))


def csv_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, blank lines, ragged lines and CRLF endings."""
    return C.file_summary(read_csv_lines(spark, folder))


def resubmitted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose data lines repeat an earlier file exactly."""
    return C.resubmitted_files(read_csv_lines(spark, folder))


def check_file_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and broken import rule: offending data rows (each file alone)."""
    out = work_folder(spark, "check_file_violations")
    return L.file_rule_counts(read_csv_lines(spark, folder), read_star(spark, folder), out)


def import_csv_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Import landed files into the star in landing order, all or nothing per file."""
    out = out or work_folder(spark, "import_csv_files")
    report, _ = L.import_csv_files(read_csv_lines(spark, folder), read_star(spark, folder), out)
    return report


def import_csv_path(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Import CSV files from disk into the star kept in ``out``, which starts empty; one row per file.

    The import goes over the lines several times.  They are kept on the executors' disks
    meanwhile, as opening many small files costs far more than reading their lines.
    """
    lines = read_csv_files(spark, path).persist(StorageLevel.DISK_ONLY)
    report, _ = L.import_csv_files(lines, empty_star(spark), out)
    lines.unpersist()
    return report


# --------------------------------------------------------------------------- loads

def _first_clean_batch(spark: SparkSession, folder: str):
    star = read_star(spark, folder)
    feed = _wide_feed(spark, folder)
    rules = Q.batch_rules_broken(feed, ["batch_id"], star.state, star.education, star.births)
    return rules.filter(F.size("rules") == 0).agg(F.min("batch_id")).first()[0]


def load_feed_batch(spark: SparkSession, folder: str, batch_id=None, out: str | None = None) -> DataFrame:
    """Load one batch (default: the least batch id that breaks no rule); return the facts."""
    out = out or work_folder(spark, "load_feed_batch")
    if batch_id is None:
        batch_id = _first_clean_batch(spark, folder)
    star = L.load_feed_batch(read_feed(spark, folder), read_star(spark, folder), batch_id, out)
    return star.births


def load_feed_in_order(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every batch in arrival order; one row per batch with its outcome."""
    out = out or work_folder(spark, "load_feed_in_order")
    report, _ = L.load_feed_in_order(read_feed(spark, folder), read_star(spark, folder), out)
    return report


def load_rejection_detail(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every batch in order; list what each rejected one clashed on and who held it."""
    out = out or work_folder(spark, "load_rejection_detail")
    L.load_feed_in_order(read_feed(spark, folder), read_star(spark, folder), out)
    return L.rejection_detail(spark, out)


def load_feed_in_runs(spark: SparkSession, folder: str, runs: int = 2, out: str | None = None) -> DataFrame:
    """Load the feed in several runs, each into the star the last one left on disk; the star's wide rows.

    The runs cut the time of arrival evenly; batches stay whole, and those of one time together.
    """
    out = out or work_folder(spark, "load_feed_in_runs")
    feed = read_feed(spark, folder)
    arrived = L.arrivals(feed).persist(StorageLevel.DISK_ONLY)
    first, last = arrived.agg(F.min(F.unix_micros("arrived_at")), F.max(F.unix_micros("arrived_at"))).first()
    for i in range(1, runs + 1):
        until = (last or 0) if i == runs else first + (last - first) * i // runs if last else 0
        landed = arrived.filter(F.unix_micros("arrived_at") <= until)
        part = feed.join(landed, "batch_id", "left_semi").persist(StorageLevel.DISK_ONLY)
        L.load_feed_in_order(part, read_star(spark, folder), out)
        part.unpersist()
    arrived.unpersist()
    return R.star_view(open_star(spark, out))


def load_and_report(spark: SparkSession, folder: str, n=None, out: str | None = None) -> DataFrame:
    """Load every batch in order, then report over the resulting star (default: all years).

    Each run writes its report, as a table and as text, to a new folder in ``<out>/reports``.
    """
    out = out or work_folder(spark, "load_and_report")
    _, result = L.load_feed_in_order(read_feed(spark, folder), read_star(spark, folder), f"{out}/load")
    star = result.star
    return _published(R.consolidated_report(star, R.all_years(star) if n is None else n), f"{out}/reports/{uuid.uuid4().hex}")


def _published(report: DataFrame, run: str) -> DataFrame:
    """The report as written to ``<run>/table``, and to ``<run>/text`` as users read it."""
    report.write.parquet(f"{run}/table")
    stored = report.sparkSession.read.parquet(f"{run}/table")
    RT.write_text(RT.report_text(stored), f"{run}/text")
    return stored


def import_and_report(spark: SparkSession, path: str, out: str, collation: str = R.BINARY_ORDER) -> DataFrame:
    """A first import and its report: CSV files under ``path`` into the star in ``out``, then every year of that star.

    ``collation`` is the text order of the report's members.  The star begins
    empty; the report goes to a new folder in ``<out>/reports``, also as text.
    """
    import_csv_path(spark, path, out)
    star = open_star(spark, out)
    report = R.consolidated_report(star, R.all_years(star), collation=collation, weight=R.WIDE_WEIGHT)
    return _published(report, f"{out}/reports/{uuid.uuid4().hex}")


# --------------------------------------------------------------------------- corrections

def merge_corrections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored facts brought up to date from the feed, each with the batch that it comes from."""
    out = out or work_folder(spark, "merge_corrections")
    return K.merge_corrections(read_feed(spark, folder), read_star(spark, folder), out).facts


def report_revisions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every figure of the report that the feed's corrections change."""
    out = out or work_folder(spark, "report_revisions")
    star = read_star(spark, folder)
    return K.report_revisions(star, K.merge_corrections(read_feed(spark, folder), star, out).star)


def publish_corrected_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The corrected statistics as CSV files, one per year, in ``<out>/files``; one row per line."""
    out = out or work_folder(spark, "publish_corrected_csv")
    merged = K.merge_corrections(read_feed(spark, folder), read_star(spark, folder), out)
    lines = csv_lines_by_year(R.star_view(merged.star))
    write_csv_files(lines, f"{out}/files")
    return lines


def report_vintages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The report over the corrected facts as it stood at the end of each year of deliveries."""
    out = out or work_folder(spark, "report_vintages")
    return K.report_vintages(read_feed(spark, folder), read_star(spark, folder), out)


def withdraw_deliveries(spark: SparkSession, folder: str, start=datetime(2019, 1, 1, tzinfo=timezone.utc),
                        end=datetime(2020, 1, 1, tzinfo=timezone.utc), out: str | None = None) -> DataFrame:
    """Load the feed, then take the batches of a period back out; the batches whose acceptance changes."""
    out = out or work_folder(spark, "withdraw_deliveries")
    feed, star = read_feed(spark, folder), read_star(spark, folder)
    L.load_feed_in_order(feed, star, f"{out}/loaded")
    return withdrawals.withdraw_deliveries(feed, star, f"{out}/loaded", f"{out}/withdrawn", start, end)


# --------------------------------------------------------------------------- repairs

def repair_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The feed with members spelt as stored, written to ``<out>/rows``.

    Its part ``conflict=false`` is a feed that loads take; ``conflict=true`` holds the rows set aside.
    """
    out = out or work_folder(spark, "repair_feed")
    rows = repair.repair_feed(read_feed(spark, folder), read_star(spark, folder))
    rows.write.partitionBy("conflict").parquet(f"{out}/rows")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


def suspect_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered figures far off their own series, such as zero births."""
    return suspects.suspect_figures(read_feed(spark, folder))


# --------------------------------------------------------------------------- members

def load_state_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Area codes the feed would add, with their greatest name."""
    return MB.new_states(read_feed(spark, folder), read_star(spark, folder).state)


def load_year_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Years the feed would add, with their leap flag."""
    return MB.new_years(read_feed(spark, folder), read_star(spark, folder).year)


def load_education_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Education codes the feed would add, with their greatest label."""
    return MB.new_education_levels(read_feed(spark, folder), read_star(spark, folder).education)


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows projected onto the fact columns."""
    return MB.fact_rows(read_feed(spark, folder))


def lookup_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered (code, name) pairs of stored codes with the stored name."""
    star = read_star(spark, folder)
    return MB.lookup_existing(read_feed(spark, folder), star.state, star.education)


def lookup_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered codes the star does not hold yet, with rows and batches."""
    star = read_star(spark, folder)
    return MB.lookup_missing(read_feed(spark, folder), star.state, star.year, star.education)


def lookup_label(spark: SparkSession, folder: str) -> DataFrame:
    """Stored label of each delivered education code."""
    return MB.lookup_label(read_feed(spark, folder), read_star(spark, folder).education)


# --------------------------------------------------------------------------- profiles and functions

def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each delivered batch."""
    return P.batch_summary(read_feed(spark, folder))


def duplicate_fact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys delivered in several batches."""
    return P.duplicate_fact_groups(read_feed(spark, folder))


def year_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """When each year's batches arrived."""
    return P.year_arrival_profile(read_feed(spark, folder))


def decode_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of each delivered gender value."""
    return P.gender_labels(read_feed(spark, folder))


def leap_year(spark: SparkSession, folder: str) -> DataFrame:
    """Leap flag of each delivered year value."""
    return P.year_leap_flags(read_feed(spark, folder))


def sql_leap_year(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL function is_leap_year applied to every stored year."""
    SQ.register_leap_year(spark)
    read_star(spark, folder).year.createOrReplaceTempView("star_year")
    return spark.sql("SELECT year, leap, is_leap_year(year) AS is_leap FROM star_year")


def sql_table_functions(spark: SparkSession, folder: str) -> DataFrame:
    """The report through the SQL table function: SELECT * FROM consolidated_report(3)."""
    SQ.register_sql(spark, read_star(spark, folder))
    return spark.sql("SELECT * FROM consolidated_report(3)")


def consolidated_report_text(spark: SparkSession, folder: str, n=M.DEFAULT_REPORT_YEARS,
                             out: str | None = None) -> DataFrame:
    """The report as fixed-width text lines, also written in order to one text file in ``out``, a new folder."""
    out = out or work_folder(spark, "report_text")
    report = R.consolidated_report(read_star(spark, folder), n)
    report.write.parquet(f"{out}/report")
    lines = RT.report_text(spark.read.parquet(f"{out}/report"))
    RT.write_text(lines, f"{out}/text")
    return lines


def star_cell_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored year: present and missing (area, education level, gender) cells."""
    star = read_star(spark, folder)
    return P.cell_coverage(R.star_view(star), star.year)
