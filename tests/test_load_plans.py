"""How loads and profiles deal out rows: what keeps their shuffles and memory in proportion to the input."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.operators import profile as P
from vitalstar.operators import quality as Q
from vitalstar.sources.tables import empty_star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def rows(spark):
    """Made-up deliveries: batch 7 arrives before batch 3 and repeats a row; nulls stand in batch 3."""
    def row(batch, day, year, births):
        return (batch, datetime(2020, 1, day, tzinfo=timezone.utc), "Xan", "xa", year, "F", "None", 1, births, Decimal("30.0"), Decimal("3000.0"))

    data = [row(7, 1, 2001, 5), row(7, 1, 2001, 5), row(7, 1, 2002, 6), row(3, 2, None, None), row(3, 2, 2001, None)]
    return spark.createDataFrame(data, M.FEED_SCHEMA).select("batch_id", "arrived_at", *M.WIDE_COLUMNS)


def test_rows_are_counted_by_fact_key_once_to_judge_their_delivery(rows, spark):
    # A made-up stored fact, which batch 3 delivers again.
    facts = rows.filter("batch_id = 7").limit(1).select(*M.FACT_KEY)
    facts = spark.createDataFrame(facts.collect(), facts.schema)
    star = empty_star(spark)
    judged = Q.batch_rules_broken(rows.filter("births IS NOT NULL OR year = 2001"), ["batch_id"], star.state, star.education, facts)
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    by_key = [line for line in plan.split("\n") if "Aggregate [" in line and "gender" in line.split("Aggregate [")[1].split("]")[0]]
    assert len(by_key) == 1
    assert {r["batch_id"]: r["rules"] for r in judged.collect()} == {7: ["primary_key"], 3: ["not_null", "primary_key"]}


def test_batch_summary_deals_rows_out_before_it_counts_them(rows):
    summary = P.batch_summary(rows)
    assert "Aggregate" not in _plan(summary).rsplit("Exchange", 1)[1] and "Join" not in _plan(summary)
    found = {r["batch_id"]: tuple(r)[2:] for r in summary.collect()}
    assert found == {7: (3, 1, 2, 2001, 2002, 16), 3: (2, 0, 1, 2001, 2001, None)}
