"""Load-rule checks, member lookups and feed profiles, against SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from oracle import assert_same

from vitalstar import jobs
from vitalstar import model as M
from vitalstar.operators import quality as Q
from vitalstar.operators import quality_sql as S

CHECKS = [
    (jobs.check_batch_violations, S.CHECK_BATCH_VIOLATIONS_SQL),
    (jobs.check_not_null, S.CHECK_NOT_NULL_SQL),
    (jobs.check_domain, S.CHECK_DOMAIN_SQL),
    (jobs.check_primary_key, S.CHECK_PRIMARY_KEY_SQL),
    (jobs.check_unique, S.CHECK_UNIQUE_SQL),
    (jobs.check_foreign_key, S.CHECK_FOREIGN_KEY_SQL),
    (jobs.check_state_name, S.CHECK_STATE_NAME_SQL),
    (jobs.check_education_label, S.CHECK_EDUCATION_LABEL_SQL),
    (jobs.audit_stored_star, S.AUDIT_STORED_STAR_SQL),
    (jobs.load_state_dim, S.LOAD_STATE_DIM_SQL),
    (jobs.load_year_dim, S.LOAD_YEAR_DIM_SQL),
    (jobs.load_education_dim, S.LOAD_EDUCATION_DIM_SQL),
    (jobs.load_fact, S.LOAD_FACT_SQL),
    (jobs.lookup_existing, S.LOOKUP_EXISTING_SQL),
    (jobs.lookup_missing, S.LOOKUP_MISSING_SQL),
    (jobs.lookup_label, S.LOOKUP_LABEL_SQL),
    (jobs.batch_summary, S.BATCH_SUMMARY_SQL),
    (jobs.duplicate_fact_groups, S.DUPLICATE_FACT_GROUPS_SQL),
    (jobs.year_arrival_profile, S.YEAR_ARRIVAL_PROFILE_SQL),
    (jobs.decode_gender, S.DECODE_GENDER_SQL),
    (jobs.leap_year, S.LEAP_YEAR_SQL),
    (jobs.star_cell_coverage, S.STAR_CELL_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
def test_checks_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_quarantine_matches_sql(spark, small_dir, scratch):
    assert_same(jobs.quarantine_invalid_batches(spark, small_dir, out=scratch), small_dir,
                S.QUARANTINE_INVALID_BATCHES_SQL)


# --------------------------------------------------------------------------- injected faults

T0 = dt.datetime(2020, 1, 1)


def _rows(spark, rows):
    data = [(b, T0, s, a, y, g, lab, c, n, None if age is None else Decimal(age),
             None if w is None else Decimal(w)) for b, s, a, y, g, lab, c, n, age, w in rows]
    return spark.createDataFrame(data, M.FEED_SCHEMA)


@pytest.fixture()
def small_star(spark):
    state = spark.createDataFrame([("Texas", "TX")], M.STATE_SCHEMA)
    level = spark.createDataFrame([(3, "High school"), (-9, "Unknown")], M.EDUCATION_SCHEMA)
    facts = spark.createDataFrame([("TX", 2016, -9, "M", 1, Decimal("29.0"), Decimal("3301.0"))], M.FACT_SCHEMA)
    return state, level, facts


# Each batch below carries one invented fault (batch 99 carries none).
FAULTS = [
    (1, "Tejas", "TX", 2020, "F", "High school", 3, 1, "25.0", "3000.0", {"state_name"}),
    (2, "Texas", "TX", 2020, "F", "Secondary", 3, 1, "25.0", "3000.0", {"education_label"}),
    (3, "Texas", "TT", 2020, "F", "High school", 3, 1, "25.0", "3000.0", {"unique"}),
    (4, "Texas", "TX", 2020, "F", "High school", 7, 1, "25.0", "3000.0", {"unique"}),
    (5, "Texas", "TX", 2016, "M", "Unknown", -9, 80001, "29.0", "3301.0", {"primary_key"}),
    (6, "Texas", "TX", 2020, "f", "High school", 3, 1, "25.0", "3000.0", {"domain"}),
    (7, "Texas", "TX", 2020, "F", "High school", 3, None, "25.0", "3000.0", {"not_null"}),
    (8, None, "NV", 2020, "F", "High school", 3, 1, "25.0", "3000.0", {"not_null"}),
    (9, "Nevada", "NEV", 2020, "F", "High school", 3, 1, "25.0", "3000.0", {"length"}),
    (10, None, "TX", 2020, "F", None, 3, 1, "25.0", "3000.0", set()),
    (99, "Texas", "TX", 2021, "M", "High school", 3, -1, "28.5", "3000.0", set()),
]


def test_each_injected_fault_is_found(spark, small_star):
    state, level, facts = small_star
    rows = _rows(spark, [f[:10] for f in FAULTS])
    got = {}
    for r in Q.batch_violations(rows, ["batch_id"], state, level, facts).collect():
        got.setdefault(r.batch_id, set()).add(r.rule)
    for f in FAULTS:
        assert got.get(f[0], set()) == f[10], f


def test_repeated_rows_and_names_inside_a_batch(spark, small_star):
    state, level, facts = small_star
    rows = _rows(spark, [
        (1, "Nevada", "NV", 2020, "F", "High school", 3, 1, "25.0", "3000.0"),
        (1, "Nevada", "NV", 2020, "F", "High school", 3, 1, "25.0", "3000.0"),   # exact repeat
        (2, "Nevada", "NV", 2020, "F", "High school", 3, 1, "25.0", "3000.0"),
        (2, "NEVADA", "NV", 2021, "F", "High school", 3, 1, "25.0", "3000.0"),   # second name, new code
        (3, None, "NV", 2020, "F", "High school", 3, 1, "25.0", "3000.0"),
        (3, "Nevada", "NV", 2021, "F", "High school", 3, 1, "25.0", "3000.0"),   # null name excused
    ])
    got = {(r.batch_id, r.rule): r.violations
           for r in Q.batch_violations(rows, ["batch_id"], state, level, facts).collect()}
    assert got == {(1, "primary_key"): 2, (2, "state_name"): 2}


def test_clean_rows_give_no_violations(spark, small_star):
    state, level, facts = small_star
    rows = _rows(spark, [(1, "Texas", "TX", 2022, "M", "High school", 3, 5, "30.0", "3100.0")])
    assert Q.batch_violations(rows, ["batch_id"], state, level, facts).count() == 0
