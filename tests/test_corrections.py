"""Corrections merged into the star and what they change in the report; text order by language."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitalstar import jobs
from vitalstar import model as M
from vitalstar.operators import report as R
from vitalstar.plans import corrections as K
from vitalstar.sources.tables import Star, read_feed, read_star

KEY = len(M.FACT_KEY)


def _merged_plainly(feed, star):
    """The corrected facts by key, one delivered row at a time; also how many rows can't be facts."""
    states = {r["state_abbreviation"]: r["state"] for r in star.state.collect()}
    labels = {r["education_level_code"]: r["mother_education_level"] for r in star.education.collect()}
    best, bad = {}, 0
    for r in feed.collect():
        fact = tuple(r[c] for c in M.FACT_COLUMNS)
        code, level = r["state_abbreviation"], r["education_level_code"]
        if (None in fact or r["gender"] not in ("M", "F") or code not in states or level not in labels
                or r["state"] not in (None, states[code]) or r["mother_education_level"] not in (None, labels[level])):
            bad += 1
            continue
        row = (r["arrived_at"], r["batch_id"], *fact[KEY:])
        best[fact[:KEY]] = max(best.get(fact[:KEY], row), row)
    facts = {tuple(f)[:KEY]: (*tuple(f)[KEY:], None) for f in star.births.select(*M.FACT_COLUMNS).collect()}
    return facts | {k: (*v[2:], v[1]) for k, v in best.items()}, bad


def _star(spark, births):
    """A made-up star of two areas, with these births for the first in 2001."""
    facts = [("NO", 2001, 1, "F", births, Decimal("28.5"), Decimal("3300.5")),
             ("SO", 2001, 1, "F", 250_000, Decimal("30.0"), Decimal("9999.5"))]
    return Star(spark.createDataFrame([("North", "NO"), ("South", "SO")], M.STATE_SCHEMA),
                spark.createDataFrame([(2001, False)], M.YEAR_SCHEMA),
                spark.createDataFrame([(1, "None")], M.EDUCATION_SCHEMA), spark.createDataFrame(facts, M.FACT_SCHEMA))


def test_revisions_list_each_changed_figure(spark, scratch):
    before = _star(spark, 150_000)
    # Made-up deliveries: a correction that lifts North over the threshold, a fact of a new year, and a bad row.
    rows = [("North", "NO", 2001, "F", None, 1, 210_000, Decimal("28.5"), Decimal("3300.5")),
            ("South", "SO", 2003, "M", "None", 1, 7, Decimal("25.0"), Decimal("3000.0")),
            ("Nord", "NO", 2001, "M", "None", 1, 9, Decimal("25.0"), Decimal("3000.0"))]
    feed = spark.createDataFrame([(i, dt.datetime(2020, 1, 1), *r) for i, r in enumerate(rows)], M.FEED_SCHEMA)
    after = K.merge_corrections(feed, before, scratch).star
    got = {(r["year"], r["section"], r["member"], r["metric"]): (r["value_before"], r["value_after"])
           for r in K.report_revisions(before, after).collect()}
    total, north = (400_000, 460_000), dict(zip(M.METRIC_COLUMNS, (210_000, 29, 29, 29, "3.301", "3.301", "3.301")))
    new_year = dict(zip(M.METRIC_COLUMNS, (7, 25, 25, 25, "3.000", "3.000", "3.000")))
    want = {(2001, 2, "F", "births"): total, (2001, 3, "1", "births"): total, (2001, 4, None, "births"): total}
    want |= {(2001, 1, "North", m): (None, Decimal(v)) for m, v in north.items()}
    want |= {(2003, s, member, m): (None, Decimal(v)) for m, v in new_year.items() for s, member in ((2, "M"), (3, "1"), (4, None))}
    assert got == want
    assert K.report_revisions(after, after).count() == 0
    assert K.report_revisions(after, before).count() == len(want)


def test_members_follow_the_language_order(spark):
    names = ["Zell", "apfel", "Ähren", "Bern"]
    star = Star(spark.createDataFrame([(n, f"{i}") for i, n in enumerate(names)], M.STATE_SCHEMA),
                spark.createDataFrame([(2001, False)], M.YEAR_SCHEMA), spark.createDataFrame([(1, "None")], M.EDUCATION_SCHEMA),
                spark.createDataFrame([(f"{i}", 2001, 1, "F", 300_000, Decimal("30.0"), Decimal("9999.5"))
                                       for i in range(4)], M.FACT_SCHEMA))

    def order(**form):
        rows = R.consolidated_report(star, 1, weight=R.WIDE_WEIGHT, **form).filter("section = 1").orderBy("position").collect()
        assert {r["max_average_birth_weight"] for r in rows} == {Decimal("10.000")}
        return [r["member"] for r in rows]

    assert order() == ["Ähren", "apfel", "Zell", "Bern"]
    assert order(collation="de") == ["Zell", "Bern", "apfel", "Ähren"]
    assert R.consolidated_report(star, 0, weight=R.WIDE_WEIGHT).schema["avg_average_birth_weight"].dataType.precision == 5


def test_vintages_equal_reports_over_what_had_arrived(spark, small_dir, scratch):
    feed, star = read_feed(spark, small_dir), read_star(spark, small_dir)
    first, last = feed.agg(F.min(F.year("arrived_at")), F.max(F.year("arrived_at"))).first()
    rows = K.report_vintages(feed, star, f"{scratch}/vintages").collect()
    assert {r["as_of_year"] for r in rows} == set(range(first, last + 1))
    for year in (first, (first + last) // 2, last):
        then = K.merge_corrections(feed.filter(F.year("arrived_at") <= year), star, f"{scratch}/{year}").star
        want = R.consolidated_report(then, R.all_years(then), weight=R.WIDE_WEIGHT).collect()
        assert sorted(str(tuple(r)[1:]) for r in rows if r["as_of_year"] == year) == sorted(str(tuple(r)) for r in want)
    assert K.report_vintages(feed.limit(0), star, f"{scratch}/none").count() == 0


def test_report_by_area_code_keeps_a_renamed_area_whole(spark, scratch):
    # Made-up rows: one area under two names, which only together pass the threshold.
    rows = [(1, dt.datetime(2020, 1, 1), name, "NO", 2001, "F", "None", 1, 150_000, Decimal("30.0"), Decimal("3000.0"))
            for name in ("North", "Nord")]
    spark.createDataFrame(rows, M.FEED_SCHEMA).write.parquet(f"{scratch}/{M.FEED_TABLE}.parquet")
    by_code, by_name = (job(spark, scratch).collect() for job in (jobs.feed_report_by_area_code, jobs.feed_consolidated_report))
    assert [(r["member"], r["births"]) for r in by_code if r["section"] == 1] == [("NO", 300_000)]
    assert not [r for r in by_name if r["section"] == 1]
    assert sorted(map(str, by_name)) == sorted(str(r) for r in by_code if r["section"] > 1)
