"""The yearly consolidated report and its building blocks.

The report has four sections per year: (1) states whose births exceed a
threshold, (2) genders, (3) education levels except the "not stated" code and
(4) the year total.  Every section carries the seven metrics of
``vitalstar.functions.metrics``.

Instead of one query per member, the report is a single grouping-sets
aggregate over the wide rows: one scan, one partial (map-side) aggregate and one
shuffle whatever the number of years or members.  The section filters are
applied after the aggregate, so a filter only affects its own section.  The
year range is resolved first from the small year dimension and passed to the
fact scan as literal bounds, which Parquet uses to skip row groups (and
partitions, when the facts are partitioned by year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.functions.columns import decode_gender
from vitalstar.functions.metrics import (
    PARTIAL_COLUMNS, finish_metrics, merge_aggs, partial_aggs,
)
from vitalstar.sources.tables import Star

INVALID_YEARS = "Invalid number of years"
#: Text order by code points, and the type that also holds weights of 10 kg.
BINARY_ORDER = "UTF8_BINARY"
WIDE_WEIGHT = "decimal(5,3)"

# grouping_id() values of the four grouping sets over
# (year, state, gender, education_level_code, mother_education_level).
_GID_SECTION = {7: M.SECTION_STATE, 11: M.SECTION_GENDER, 12: M.SECTION_EDUCATION, 15: M.SECTION_TOTAL}


# --------------------------------------------------------------------------- view

def star_view(star: Star) -> DataFrame:
    """Wide rows rebuilt from the star: facts inner-joined to their three dimensions.

    Facts whose area code, year or education code has no dimension row are
    dropped (exact equality).  The dimensions are small; Spark broadcasts them
    when their estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
    and falls back to a shuffle join otherwise.
    """
    f = star.births.alias("f")
    s = star.state.alias("s")
    y = star.year.select("year").alias("y")
    e = star.education.alias("e")
    joined = (
        f.join(s, F.col("f.state_abbreviation") == F.col("s.state_abbreviation"), "inner")
        .join(y, F.col("f.year") == F.col("y.year"), "inner")
        .join(e, F.col("f.education_level_code") == F.col("e.education_level_code"), "inner")
    )
    return joined.select(
        F.col("s.state").alias("state"),
        F.col("s.state_abbreviation").alias("state_abbreviation"),
        F.col("y.year").alias("year"),
        F.col("f.gender").alias("gender"),
        F.col("e.mother_education_level").alias("mother_education_level"),
        F.col("e.education_level_code").alias("education_level_code"),
        F.col("f.births").alias("births"),
        F.col("f.mother_average_age").alias("mother_average_age"),
        F.col("f.average_birth_weight").alias("average_birth_weight"),
    )


def register_star_view(star: Star, name: str = "us_births_view") -> DataFrame:
    """Register the wide view under ``name`` and return it."""
    view = star_view(star)
    view.createOrReplaceTempView(name)
    return view


# --------------------------------------------------------------------------- years

def year_bounds(years: DataFrame) -> DataFrame:
    """One row: the least and greatest year (both null when there are none)."""
    return years.agg(F.min("year").cast("int").alias("min_year"), F.max("year").cast("int").alias("max_year"))


def check_year_count(n) -> int:
    """Validate the number of report years; negative or missing ``n`` fails."""
    if n is None or isinstance(n, bool) or int(n) != n or n < 0:
        raise ValueError(INVALID_YEARS)
    return int(n)


def year_range(years: DataFrame, n) -> tuple[int, int] | None:
    """The inclusive year range of the first ``n`` calendar years.

    From the least stored year L to L + n - 1, capped at the greatest stored
    year.  Missing calendar years count towards ``n``.  Returns None when no
    year qualifies (n = 0 or no stored years).  Only a one-row aggregate comes
    back to the driver.
    """
    n = check_year_count(n)
    lo, hi = year_bounds(years).first()
    if lo is None or n == 0:
        return None
    return lo, min(lo + n - 1, hi)


def filter_year_range(years: DataFrame, lo, hi) -> DataFrame:
    """Stored years within the inclusive range [lo, hi]; a null bound gives none."""
    if lo is None or hi is None:
        return years.limit(0)
    return years.filter(F.col("year").between(F.lit(lo), F.lit(hi)))


def first_n_years(years: DataFrame, n) -> DataFrame:
    """Stored year rows among the first ``n`` calendar years from the earliest."""
    rng = year_range(years, n)
    if rng is None:
        return years.limit(0)
    return filter_year_range(years, *rng)


def years_with_data(star: Star) -> DataFrame:
    """Stored year rows that have at least one stored fact."""
    return star.year.join(star.births.select("year"), "year", "left_semi")


# --------------------------------------------------------------------------- sections

def _ranked(df: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def _member_order(collation: str) -> list[Column]:
    """Members descending in the text order, nulls first; what it holds equal in binary order, then by code ascending."""
    by_code = [F.col("member").desc_nulls_first(), F.col("_code").asc_nulls_first()]
    return by_code if collation == BINARY_ORDER else [F.collate("member", collation).desc_nulls_first(), *by_code]


def section_rows(
    wide: DataFrame,
    threshold: int = M.STATE_BIRTHS_THRESHOLD,
    not_stated: int = M.EDUCATION_NOT_STATED,
    pre_aggregated: bool = False,
    years: DataFrame | None = None,
    collation: str = BINARY_ORDER,
) -> DataFrame:
    """All four report sections for every non-null year of ``wide``, in one aggregate.

    ``wide`` holds wide rows, or, with ``pre_aggregated``, partial-metric
    cells keyed by (year, state, gender, education code, label) such as a
    streaming state keeps.  When ``years`` (one column ``year``) is given,
    each of those years gets a total row even without data: one placeholder
    row per year joins the same aggregate (so the facts are still scanned
    once) and only counts towards section 4, where its null metrics change
    nothing.  Returns the report columns plus ``_code`` (the education code
    of section 3 rows), ranked within year and section.
    """
    keys = ["year", "state", "gender", "education_level_code", "mother_education_level"]
    data = wide.filter(F.col("year").isNotNull()).withColumn("_real", F.lit(1))
    if years is not None:
        pads = years.select(
            F.col("year").cast(wide.schema["year"].dataType).alias("year"),
            *[F.lit(None).cast(wide.schema[c].dataType).alias(c) for c in wide.columns if c != "year"],
            F.lit(None).cast("int").alias("_real"),
        )
        data = data.unionByName(pads)
    agg = (
        data.groupingSets(
            [["year", "state"], ["year", "gender"],
             ["year", "education_level_code", "mother_education_level"], ["year"]],
            *keys,
        )
        .agg(*(merge_aggs() if pre_aggregated else partial_aggs()),
             F.count("_real").alias("_real_rows"), F.grouping_id().alias("_gid"))
    )
    section = F.coalesce(*[F.when(F.col("_gid") == g, F.lit(s)) for g, s in _GID_SECTION.items()])
    member = (
        F.when(section == M.SECTION_STATE, F.col("state"))
        .when(section == M.SECTION_GENDER, F.col("gender"))
        .when(section == M.SECTION_EDUCATION, F.col("mother_education_level"))
    )
    rows = agg.select(
        F.col("year").cast("int").alias("year"),
        section.cast("int").alias("section"),
        member.alias("member"),
        F.when(section == M.SECTION_EDUCATION, F.col("education_level_code")).alias("_code"),
        "_real_rows",
        *[c for c in agg.columns if c.startswith("p_")],
    )
    keep = (
        ((F.col("section") == M.SECTION_STATE) & (F.col("p_births") > F.lit(threshold)))
        | ((F.col("section") == M.SECTION_GENDER) & (F.col("_real_rows") > 0))
        | (F.col("section") == M.SECTION_TOTAL)
        | ((F.col("section") == M.SECTION_EDUCATION) & F.col("_code").isNotNull()
           & (F.col("_code") != F.lit(not_stated)))
    )
    return _ranked(rows.filter(keep), ["year", "section"], _member_order(collation))


def _finish(rows: DataFrame, lead: list[str], *weight: str) -> DataFrame:
    return rows.select(*[F.col(c) for c in lead], *finish_metrics(*weight))


def report_from_wide(
    wide: DataFrame,
    years: DataFrame | None = None,
    threshold: int = M.STATE_BIRTHS_THRESHOLD,
    not_stated: int = M.EDUCATION_NOT_STATED,
    pre_aggregated: bool = False,
    collation: str = BINARY_ORDER,
    weight: str = "decimal(4,3)",
) -> DataFrame:
    """The consolidated report over wide rows (or partial-metric cells).

    When ``years`` (a one-column DataFrame of report years) is given, each of
    those years without rows still gets a section-4 total of null metrics.
    ``collation`` is the text order of members, such as ``UNICODE`` or ``es``.
    """
    rows = _finish(section_rows(wide, threshold, not_stated, pre_aggregated, years, collation),
                   ["year", "section", "position", "member"], weight)
    return rows.select(*M.REPORT_COLUMNS)


def _report_view(star: Star, n) -> tuple[DataFrame, DataFrame] | None:
    """Wide rows and year rows of the first ``n`` years; None without such a year."""
    rng = year_range(star.year, n)
    if rng is None:
        return None
    in_range = F.col("year").between(*map(F.lit, rng))
    years = star.year.filter(in_range)
    return star_view(Star(star.state, years, star.education, star.births.filter(in_range))), years.select("year")


def consolidated_report(
    star: Star,
    n=M.DEFAULT_REPORT_YEARS,
    threshold: int = M.STATE_BIRTHS_THRESHOLD,
    not_stated: int = M.EDUCATION_NOT_STATED,
    keep_empty_years: bool = True,
    **form: str,
) -> DataFrame:
    """The flagship report over the first ``n`` years of the star.

    ``keep_empty_years=False`` leaves out years without facts entirely (the
    draft variant); those years still count towards ``n``.  ``form`` can name a
    ``collation`` and the type of a ``weight`` (see ``report_from_wide``).
    """
    found = _report_view(star, n)
    if found is None:
        empty = star.births.sparkSession.createDataFrame([], M.REPORT_SCHEMA)
        return empty.select(*[F.col(c).cast(form["weight"]).alias(c) if "weight" in form and c.endswith("birth_weight")
                              else F.col(c) for c in M.REPORT_COLUMNS])
    view, years = found
    return report_from_wide(view, years if keep_empty_years else None, threshold, not_stated, **form)


def all_years(star: Star) -> int:
    """The number of calendar years from the first stored year to the last."""
    lo, hi = year_bounds(star.year).first()
    return 0 if lo is None else hi - lo + 1


def report_lines(star: Star, n) -> DataFrame:
    """The report's lines without their order, education levels known by code: year, section, member, metrics."""
    found = _report_view(star, n)
    if found is None:
        return star.births.sparkSession.createDataFrame([], M.REPORT_SCHEMA).drop("position")
    rows = _finish(section_rows(found[0], years=found[1]), ["year", "section", "member", "_code"], WIDE_WEIGHT)
    return rows.withColumn("member", F.coalesce(F.col("_code").cast("string"), "member")).drop("_code")


def report_years_with_data(star: Star, n=M.DEFAULT_REPORT_YEARS, **kw) -> DataFrame:
    """Consolidated report that skips years without facts (they still count in ``n``)."""
    return consolidated_report(star, n, keep_empty_years=False, **kw)


REPORT_CELL_KEYS = ["year", "state", "gender", "education_level_code", "mother_education_level"]


def report_cells(wide: DataFrame) -> DataFrame:
    """Partial metrics per report cell (year, state, gender, code, label).

    Every section of the report is a roll-up of these cells, so they are the
    state to keep when rows arrive over time.
    """
    return wide.groupBy(*REPORT_CELL_KEYS).agg(*partial_aggs())


def feed_consolidated_report(feed: DataFrame, **kw) -> DataFrame:
    """The report computed straight over delivered wide rows, every non-null year.

    Rows count as given: repeats, variants and dirty values included.  Null
    names, genders and labels are members of their sections.
    """
    return report_from_wide(feed.select(*M.WIDE_COLUMNS), None, **kw)


# --------------------------------------------------------------------------- single sections

def _metrics_by(view: DataFrame, keys: list[str]) -> DataFrame:
    return view.groupBy(*keys).agg(*partial_aggs())


def state_section(view: DataFrame, threshold: int = M.STATE_BIRTHS_THRESHOLD) -> DataFrame:
    """Per year, states whose births exceed ``threshold``, ranked by name descending."""
    rows = _metrics_by(view, ["year", "state"]).filter(F.col("p_births") > F.lit(threshold))
    return _ranked(rows, ["year"], [F.col("state").desc_nulls_first()])


def gender_section(view: DataFrame) -> DataFrame:
    """Per year and gender code, ranked by code descending."""
    rows = _metrics_by(view, ["year", "gender"])
    return _ranked(rows, ["year"], [F.col("gender").desc_nulls_first()])


def education_section(view: DataFrame, not_stated: int = M.EDUCATION_NOT_STATED,
                      order: str = "label") -> DataFrame:
    """Per year and stated education level; ranked by label descending or code ascending."""
    rows = _metrics_by(
        view.filter(F.col("education_level_code") != F.lit(not_stated)),
        ["year", "education_level_code", "mother_education_level"],
    )
    if order == "label":
        ordering = [F.col("mother_education_level").desc_nulls_first(),
                    F.col("education_level_code").asc()]
    elif order == "code":
        ordering = [F.col("education_level_code").asc()]
    else:
        raise ValueError(f"unknown education order {order!r}")
    return _ranked(rows, ["year"], ordering)


def total_section(view: DataFrame) -> DataFrame:
    """Per year, metrics over all of its rows."""
    return _metrics_by(view, ["year"])


def _year_view(star: Star, year) -> DataFrame:
    sub = Star(star.state, star.year.filter(F.col("year") == F.lit(year)), star.education,
               star.births.filter(F.col("year") == F.lit(year)))
    return star_view(sub)


def report_states(star: Star, year, threshold: int = M.STATE_BIRTHS_THRESHOLD) -> DataFrame:
    """Metrics for one year for each state above the threshold."""
    return _finish(state_section(_year_view(star, year), threshold), ["state", "position"])


def report_gender(star: Star, year) -> DataFrame:
    """Metrics for one year for each gender code."""
    rows = gender_section(_year_view(star, year)).withColumn("gender_label", decode_gender("gender"))
    return _finish(rows, ["gender", "gender_label", "position"])


def report_education(star: Star, year, not_stated: int = M.EDUCATION_NOT_STATED,
                     order: str = "label") -> DataFrame:
    """Metrics for one year for each stated education level."""
    rows = education_section(_year_view(star, year), not_stated, order)
    return _finish(rows, ["education_level_code", "mother_education_level", "position"])


def report_year_total(star: Star) -> DataFrame:
    """Metrics over all facts of each stored year; years without facts get nulls."""
    totals = _finish(total_section(star_view(star)), ["year"])
    return (
        star.year.select("year")
        .join(totals, "year", "left")
        .select(F.col("year").cast("int"), *M.METRIC_COLUMNS)
    )


def concat_sections(
    star: Star,
    n=M.DEFAULT_REPORT_YEARS,
    threshold: int = M.STATE_BIRTHS_THRESHOLD,
    not_stated: int = M.EDUCATION_NOT_STATED,
) -> DataFrame:
    """The report built by stacking the four per-section queries, year by year.

    Same rows as ``consolidated_report``; it runs one aggregate per section and
    unions them, so it serves as an independent check of the grouping-sets plan.
    """
    rng = year_range(star.year, n)
    spark = star.births.sparkSession
    if rng is None:
        return spark.createDataFrame([], M.REPORT_SCHEMA)
    lo, hi = rng
    in_range = F.col("year").between(F.lit(lo), F.lit(hi))
    sub = Star(star.state, star.year.filter(in_range), star.education, star.births.filter(in_range))
    view = star_view(sub)
    lead = ["year", "section", "position", "member"]
    parts = [
        _finish(state_section(view, threshold).select(
            "year", F.lit(M.SECTION_STATE).alias("section"), "position",
            F.col("state").alias("member"), *PARTIAL_COLUMNS), lead),
        _finish(gender_section(view).select(
            "year", F.lit(M.SECTION_GENDER).alias("section"), "position",
            F.col("gender").alias("member"), *PARTIAL_COLUMNS), lead),
        _finish(education_section(view, not_stated).select(
            "year", F.lit(M.SECTION_EDUCATION).alias("section"), "position",
            F.col("mother_education_level").alias("member"), *PARTIAL_COLUMNS), lead),
    ]
    totals = _finish(total_section(view), ["year"])
    parts.append(
        sub.year.select("year").join(totals, "year", "left").select(
            "year", F.lit(M.SECTION_TOTAL).alias("section"), F.lit(1).alias("position"),
            F.lit(None).cast("string").alias("member"), *M.METRIC_COLUMNS)
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.col("year").cast("int"), F.col("section").cast("int"), F.col("position").cast("int"),
        "member", *M.METRIC_COLUMNS,
    )


# --------------------------------------------------------------------------- other views

def having_threshold(star: Star, threshold: int = M.STATE_BIRTHS_THRESHOLD) -> DataFrame:
    """(year, state, births) for state-years whose births exceed the threshold."""
    return (
        star_view(star).groupBy("year", "state")
        .agg(F.sum(F.col("births").cast("bigint")).alias("births"))
        .filter(F.col("births") > F.lit(threshold))
        .select(F.col("year").cast("int"), "state", "births")
    )


def first_row_label(star: Star, threshold: int = M.STATE_BIRTHS_THRESHOLD) -> DataFrame:
    """Text-report prefix of each qualifying state row: the year on the first row, else ----."""
    ranked = _ranked(having_threshold(star, threshold), ["year"], [F.col("state").desc()])
    return ranked.select(
        "year", "state",
        F.when(F.col("position") == 1, F.col("year").cast("string")).otherwise(F.lit("----"))
        .alias("prefix"),
    )


def distinct_members(star: Star, not_stated: int = M.EDUCATION_NOT_STATED) -> DataFrame:
    """Members present in each year: gender codes (section 2) and stated education levels (3)."""
    view = star_view(star)
    genders = view.select(
        F.col("year").cast("int").alias("year"), F.lit(M.SECTION_GENDER).alias("section"),
        F.col("gender").alias("member"), F.lit(None).cast("int").alias("code"),
    ).distinct()
    levels = view.filter(F.col("education_level_code") != F.lit(not_stated)).select(
        F.col("year").cast("int").alias("year"), F.lit(M.SECTION_EDUCATION).alias("section"),
        F.col("mother_education_level").alias("member"),
        F.col("education_level_code").cast("int").alias("code"),
    ).distinct()
    return genders.unionByName(levels)


def metric_bundle(wide: DataFrame) -> DataFrame:
    """The seven metrics for every (state_abbreviation, year) pair; nulls form groups."""
    return _finish(_metrics_by(wide, ["state_abbreviation", "year"]),
                   ["state_abbreviation", "year"])
