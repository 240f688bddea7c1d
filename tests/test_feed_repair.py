"""Repairs of delivered rows, suspect figures, and deliveries taken back out of a loaded star."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone
from fractions import Fraction
from statistics import median

import pytest

from vitalstar import jobs
from vitalstar import model as M
from vitalstar.operators.repair import repair_feed
from vitalstar.operators.suspects import SERIES, suspect_figures
from vitalstar.sources.tables import Star, read_feed, read_star


def _found(value, column, rows):
    if value is None:
        return None
    same = [r for r in rows if r[column] == value]
    if not same and isinstance(value, str):
        same = [r for r in rows if r[column] is not None and r[column].strip(" ").lower() == value.strip(" ").lower()]
    return same[0] if len(same) == 1 else None


def _repaired(row, star_rows):
    """One delivered row, repaired on its own."""
    new, conflict = dict(row), False
    for rows, columns in star_rows:
        found = [f for f in (_found(row[c], c, rows) for c in columns) if f is not None]
        if len(found) == 2 and found[0] is not found[1]:
            conflict = True
        elif found:
            new |= {c: found[0][c] for c in columns}
    if row["gender"] is not None and row["gender"].strip(" ").upper() in ("M", "F"):
        new["gender"] = row["gender"].strip(" ").upper()
    return tuple(new.values()), tuple(sorted(c for c in new if new[c] != row[c])), conflict


@pytest.mark.parametrize("made_up", [False, True])
def test_repairs_equal_a_plain_repair_of_each_row(spark, odd_dir, made_up):
    star, feed = read_star(spark, odd_dir), read_feed(spark, odd_dir)
    if made_up:
        # Made-up members and rows: spellings, conflicts, names that two rows hold, unknown ones and nulls.
        star = Star(spark.createDataFrame([("North", "NO"), ("South", "SO"), ("north ", "N2"), ("East", "EA"), (None, "NN")], M.STATE_SCHEMA),
                    star.year, spark.createDataFrame([(1, "None"), (2, "High school"), (2, "College")], M.EDUCATION_SCHEMA), star.births)
        names, codes = ["North", " NORTH", "south", "East", "West", None], ["NO", "so ", "n2", "XX", "NN", None]
        levels = [(1, "none "), (1, "College"), (2, "college"), (None, "HIGH SCHOOL"), (3, None)]
        rows = [(i, datetime(2020, 1, 1), n, c, 2001, g, lv[1], lv[0], 5, None, None) for i, (n, c, g, lv) in enumerate(
            (n, c, g, lv) for n in names for c in codes for g in ("M", " f", "x", None) for lv in levels)]
        feed = spark.createDataFrame(rows * 2, M.FEED_SCHEMA)
    star_rows = [([r.asDict() for r in star.state.collect()], ("state_abbreviation", "state")),
                 ([r.asDict() for r in star.education.collect()], ("education_level_code", "mother_education_level"))]
    columns = ["batch_id", "arrived_at", *M.WIDE_COLUMNS]
    want = Counter(_repaired(r.asDict(), star_rows) for r in feed.select(*columns).collect())
    once = repair_feed(feed, star)
    assert Counter((tuple(r)[:-2], tuple(r["repaired"]), r["conflict"]) for r in once.collect()) == want
    assert repair_feed(once, star).filter("size(repaired) > 0").count() == 0
    assert any(changed for _, changed, _ in want) and (not made_up or any(conflict for *_, conflict in want))


def test_repaired_feed_is_written_for_loads(spark, small_dir, scratch):
    rows = jobs.repair_feed(spark, small_dir, f"{scratch}/repaired")
    feed = spark.read.parquet(f"{scratch}/repaired/rows/conflict=false")
    assert rows.count() == read_feed(spark, small_dir).count()
    assert feed.count() == rows.filter("not conflict").count() and {f.name for f in M.FEED_SCHEMA} <= set(feed.columns)


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_suspects_equal_plain_medians(spark, request, folder_fixture):
    feed = read_feed(spark, request.getfixturevalue(folder_fixture))
    rows, series = [r.asDict() for r in feed.collect()], defaultdict(list)
    for r in rows:
        for m in M.MEASURES:
            if None not in [r[c] for c in SERIES] and r[m] is not None:
                series[(*[r[c] for c in SERIES], m)].append(Fraction(r[m]))
    bounds = {}
    for key, values in series.items():
        if len(values) >= 10:
            middle = median(values)
            bounds[key] = middle, median([abs(v - middle) for v in values])
    want = Counter()
    for r in rows:
        for m in M.MEASURES:
            middle, spread = bounds.get((*[r[c] for c in SERIES], m), (0, None))
            if spread is not None and r[m] is not None and abs(Fraction(r[m]) - middle) > 10 * spread:
                want[(r["batch_id"], r["arrived_at"], *[r[k] for k in M.FACT_KEY], m, Fraction(r[m]), middle, spread)] += 1
    got = Counter((*tuple(r)[:-3], *[Fraction(v) for v in tuple(r)[-3:]]) for r in suspect_figures(feed).collect())
    assert got == want and want
