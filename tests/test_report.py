"""The consolidated report and its sections, against SQL and a hand-checked fixture."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from oracle import assert_same

from vitalstar import jobs
from vitalstar.operators import report as R
from vitalstar.operators import report_sql as S
from vitalstar.sources.tables import Star, read_star

REPORT_QUERIES = [
    (jobs.consolidated_report, S.CONSOLIDATED_REPORT_SQL),
    (jobs.concat_sections, S.CONSOLIDATED_REPORT_SQL),
    (jobs.report_years_with_data, S.REPORT_YEARS_WITH_DATA_SQL),
    (jobs.feed_consolidated_report, S.FEED_CONSOLIDATED_REPORT_SQL),
    (jobs.metric_bundle, S.METRIC_BUNDLE_SQL),
    (jobs.report_year_total, S.REPORT_YEAR_TOTAL_SQL),
    (jobs.report_states, S.REPORT_STATES_SQL),
    (jobs.report_gender, S.REPORT_GENDER_SQL),
    (jobs.report_education, S.REPORT_EDUCATION_SQL),
    (jobs.report_education_by_code, S.REPORT_EDUCATION_BY_CODE_SQL),
    (jobs.star_join, S.STAR_JOIN_SQL),
    (jobs.year_bounds, S.YEAR_BOUNDS_SQL),
    (jobs.first_n_years, S.FIRST_N_YEARS_SQL),
    (jobs.filter_year_range, S.FILTER_YEAR_RANGE_SQL),
    (jobs.years_with_data, S.YEARS_WITH_DATA_SQL),
    (jobs.having_threshold, S.HAVING_THRESHOLD_SQL),
    (jobs.first_row_label, S.FIRST_ROW_LABEL_SQL),
    (jobs.distinct_members, S.DISTINCT_MEMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORT_QUERIES, ids=[j.__name__ for j, _ in REPORT_QUERIES])
def test_report_queries_match_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", REPORT_QUERIES[:4], ids=[j.__name__ for j, _ in REPORT_QUERIES[:4]])
def test_report_queries_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_all_years_report_matches_sql(spark, small_dir):
    assert_same(jobs.consolidated_report(spark, small_dir, n=1000000), small_dir,
                S.CONSOLIDATED_REPORT_ALL_YEARS_SQL)


# --------------------------------------------------------------------------- hand-checked fixture

# Invented rows: Texas reaches 200001 births only with its "-9" row, Ohio has
# exactly 200000, 2018 is missing, and one label holds a quoted comma.
FIXTURE = [
    ("Texas", "TX", 2016, "F", "Bachelor's degree (BA, BS)", 6, 120000, "28.0", "3200.0"),
    ("Texas", "TX", 2016, "M", "Unknown", -9, 80001, "29.0", "3301.0"),
    ("Ohio", "OH", 2016, "F", "8th grade or less", 1, 100000, "24.4", "3100.4"),
    ("Ohio", "OH", 2016, "M", "High school", 3, 100000, "30.5", "3400.0"),
    ("California", "CA", 2016, "M", "Associate degree", 5, 250000, "31.2", "3350.5"),
    ("Ohio", "OH", 2017, "F", "8th grade or less", 1, 500, "22.5", "2999.5"),
    ("Texas", "TX", 2019, "M", "Associate degree", 5, 300000, "26.5", "3000.0"),
]

EXPECTED_N4 = [
    (2016, 1, "Texas", 200001, 29, 28, 29, "3.251", "3.200", "3.301"),
    (2016, 1, "California", 250000, 31, 31, 31, "3.351", "3.351", "3.351"),
    (2016, 2, "M", 430001, 30, 29, 31, "3.351", "3.301", "3.400"),
    (2016, 2, "F", 220000, 26, 24, 28, "3.150", "3.100", "3.200"),
    (2016, 3, "High school", 100000, 31, 31, 31, "3.400", "3.400", "3.400"),
    (2016, 3, "Bachelor's degree (BA, BS)", 120000, 28, 28, 28, "3.200", "3.200", "3.200"),
    (2016, 3, "Associate degree", 250000, 31, 31, 31, "3.351", "3.351", "3.351"),
    (2016, 3, "8th grade or less", 100000, 24, 24, 24, "3.100", "3.100", "3.100"),
    (2016, 4, None, 650001, 29, 24, 31, "3.270", "3.100", "3.400"),
    (2017, 2, "F", 500, 23, 23, 23, "3.000", "3.000", "3.000"),
    (2017, 3, "8th grade or less", 500, 23, 23, 23, "3.000", "3.000", "3.000"),
    (2017, 4, None, 500, 23, 23, 23, "3.000", "3.000", "3.000"),
    (2019, 1, "Texas", 300000, 27, 27, 27, "3.000", "3.000", "3.000"),
    (2019, 2, "M", 300000, 27, 27, 27, "3.000", "3.000", "3.000"),
    (2019, 3, "Associate degree", 300000, 27, 27, 27, "3.000", "3.000", "3.000"),
    (2019, 4, None, 300000, 27, 27, 27, "3.000", "3.000", "3.000"),
]


def fixture_star(spark, extra_years=()) -> Star:
    rows = [(s, a, y, g, lab, c, b, Decimal(age), Decimal(w)) for s, a, y, g, lab, c, b, age, w in FIXTURE]
    facts = spark.createDataFrame([(a, y, c, g, b, age, w) for s, a, y, g, lab, c, b, age, w in rows],
                                  "state_abbreviation string, year int, education_level_code int, gender string, "
                                  "births int, mother_average_age decimal(3,1), average_birth_weight decimal(5,1)")
    states = spark.createDataFrame(sorted({(s, a) for s, a, *_ in rows}), "state string, state_abbreviation string")
    years = sorted({r[2] for r in rows} | set(extra_years))
    year_df = spark.createDataFrame([(y, y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) for y in years],
                                    "year int, leap boolean")
    levels = spark.createDataFrame(sorted({(c, lab) for _, _, _, _, lab, c, *_ in rows}),
                                   "education_level_code int, mother_education_level string")
    return Star(states, year_df, levels, facts)


def _ordered(df):
    rows = sorted(df.collect(), key=lambda r: (r.year, r.section, r.position))
    return [(r.year, r.section, r.member, r.births, r.avg_mother_average_age, r.min_mother_average_age,
             r.max_mother_average_age, str(r.avg_average_birth_weight), str(r.min_average_birth_weight),
             str(r.max_average_birth_weight)) for r in rows]


def test_fixture_report_rows(spark):
    star = fixture_star(spark)
    assert _ordered(R.consolidated_report(star, 4)) == EXPECTED_N4
    assert _ordered(R.consolidated_report(star, 100)) == EXPECTED_N4
    assert _ordered(R.concat_sections(star, 4)) == EXPECTED_N4


@pytest.mark.parametrize("n,rows", [(0, 0), (1, 9), (2, 12), (3, 12), (4, 16), (100, 16)])
def test_fixture_year_counts(spark, n, rows):
    assert R.consolidated_report(fixture_star(spark), n).count() == rows


@pytest.mark.parametrize("n", [-1, None])
def test_invalid_year_count(spark, n):
    with pytest.raises(ValueError, match="Invalid number of years"):
        R.consolidated_report(fixture_star(spark), n)


def test_year_without_facts_gets_null_total(spark):
    star = fixture_star(spark, extra_years=[2018])
    assert R.consolidated_report(star, 3).count() == 13
    last = [r for r in R.consolidated_report(star, 3).collect() if r.year == 2018]
    assert len(last) == 1 and last[0].section == 4 and last[0].births is None
    assert R.report_years_with_data(star, 3).count() == 12


EXPECTED_TEXT = """\
-------------------------------------------------------------------------------------------------------------------------------------------------------------------- |
---------------------------------------------------------------------CONSOLIDATED BIRTH REPORT----------------------------------------------------------------------|
-------------------------------------------------------------------------------------------------------------------------------------------------------------------- |
Year Category                                                                         Total      Avg Age    Min Age    Max Age    Avg Weight Min Weight Max Weight|
-------------------------------------------------------------------------------------------------------------------------------------------------------------------- |
2016 State: Texas                                                                     200001        29         28         29         3.251      3.200      3.301     |
---- State: California                                                                250000        31         31         31         3.351      3.351      3.351     |
---- Gender: Male                                                                     430001        30         29         31         3.351      3.301      3.400     |
---- Gender: Female                                                                   220000        26         24         28         3.150      3.100      3.200     |
---- Education: High school                                                           100000        31         31         31         3.400      3.400      3.400     |
---- Education: Bachelor's degree (BA, BS)                                            120000        28         28         28         3.200      3.200      3.200     |
---- Education: Associate degree                                                      250000        31         31         31         3.351      3.351      3.351     |
---- Education: 8th grade or less                                                     100000        24         24         24         3.100      3.100      3.100     |
------------------------------------------------------------------------------------- 650001        29         24         31         3.270      3.100      3.400     |
-------------------------------------------------------------------------------------------------------------------------------------------------------------------- |
---- Gender: Female                                                                   500           23         23         23         3.000      3.000      3.000     |
---- Education: 8th grade or less                                                     500           23         23         23         3.000      3.000      3.000     |
------------------------------------------------------------------------------------- 500           23         23         23         3.000      3.000      3.000     |
-------------------------------------------------------------------------------------------------------------------------------------------------------------------- |
-------------------------------------------------------------------------------------------------------------------------------------------------------------------- |
"""


def test_exact_rounding_of_means(spark):
    # One 28.4 among 20,000 values of 28.5: the exact mean is just below 28.5.
    facts = spark.range(20001).selectExpr(
        "'TX' AS state_abbreviation", "2016 AS year", "CAST(id AS INT) AS education_level_code",
        "'F' AS gender", "1 AS births",
        "CAST(CASE WHEN id = 0 THEN 28.4 ELSE 28.5 END AS DECIMAL(3,1)) AS mother_average_age",
        "CAST(CASE WHEN id = 0 THEN 3250.4 ELSE 3250.5 END AS DECIMAL(5,1)) AS average_birth_weight")
    states = spark.createDataFrame([("Texas", "TX")], "state string, state_abbreviation string")
    years = spark.createDataFrame([(2016, True)], "year int, leap boolean")
    levels = spark.range(20001).selectExpr("CAST(id AS INT) AS education_level_code",
                                           "CAST(id AS STRING) AS mother_education_level")
    total = [r for r in R.consolidated_report(Star(states, years, levels, facts), 1).collect()
             if r.section == 4][0]
    assert total.avg_mother_average_age == 28
    assert str(total.avg_average_birth_weight) == "3.250"


def test_star_view_drops_orphans(spark, small_dir):
    star = read_star(spark, small_dir)
    assert R.star_view(star).count() <= star.births.count()
