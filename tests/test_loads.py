"""Loads into the star: one batch, every batch in order, landed files; against a sequential loader."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest
import sequential as SQ

from vitalstar import jobs
from vitalstar import model as M
from vitalstar.operators import report as R
from vitalstar.sources.steps import finished, write_new
from vitalstar.sources.tables import Star, read_feed, read_star


def _python_star(star):
    return SQ.Star([tuple(r) for r in star.state.collect()], [tuple(r) for r in star.year.collect()],
                   [tuple(r) for r in star.education.collect()], [tuple(r) for r in star.births.collect()])


def _expected_feed_outcome(feed, star):
    by, at = defaultdict(list), {}
    for r in feed.collect():
        by[r.batch_id].append(r.asDict())
        at[r.batch_id] = min(r.arrived_at, at.get(r.batch_id, r.arrived_at))
    py = _python_star(star)
    return SQ.load_in_order([((at[b], b), b, rows) for b, rows in by.items()], py), py


def test_report_after_loads_covers_the_sequential_loaders_star(spark, small_dir, scratch):
    _, py = _expected_feed_outcome(read_feed(spark, small_dir), read_star(spark, small_dir))
    star = Star(spark.createDataFrame([(name, code) for code, name in py.state.items()], M.STATE_SCHEMA),
                spark.createDataFrame(list(py.years.items()), M.YEAR_SCHEMA),
                spark.createDataFrame(list(py.edu.items()), M.EDUCATION_SCHEMA),
                spark.createDataFrame(py.facts, M.FACT_SCHEMA))
    got = jobs.load_and_report(spark, small_dir, out=scratch)
    assert _rows(got.fillna("", "member")) == _rows(R.consolidated_report(star, R.all_years(star)).fillna("", "member"))


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _leave_behind(folder: str) -> Path:
    """What a run that stopped while writing leaves: a folder without a success marker."""
    path = Path(folder)
    path.mkdir(parents=True)
    (path / "part-unfinished").write_text("half")
    return path / "part-unfinished"


def test_unfinished_tables_are_written_beside_not_over(spark, scratch):
    assert finished(spark, f"{scratch}/t") is None
    left = _leave_behind(f"{scratch}/t")
    assert finished(spark, f"{scratch}/t") is None
    for n in (2, 3):
        path = write_new(spark.range(n), f"{scratch}/t")
        assert finished(spark, f"{scratch}/t") == path
        assert spark.read.parquet(path).count() == n
    assert left.read_text() == "half"
