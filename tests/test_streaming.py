"""Streaming jobs equal their batch counterparts, across restarts."""

from __future__ import annotations

import os

from oracle import spark_rows
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.operators import quality as Q
from vitalstar.operators import report as R
from vitalstar.sources.tables import read_feed, read_star
from vitalstar.streaming import feed as S


def _land(df, time_col, key, landing, cut):
    """Land rows up to ``cut`` (inclusive) first and the rest second, each batch whole."""
    t = F.col(time_col)
    df.filter(t <= F.lit(cut)).repartition(2, key).write.parquet(os.path.join(landing, "slice=0"))
    yield
    df.filter(t > F.lit(cut)).repartition(2, key).write.parquet(os.path.join(landing, "slice=1"))
    yield


def _middle(df, col):
    seconds = df.selectExpr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros({col}))").first()[0]
    return df.sparkSession.sql(f"SELECT timestamp_micros({int(seconds)})").first()[0]


def test_stream_report_equals_batch_report(spark, small_dir, scratch):
    feed = read_feed(spark, small_dir).select(*M.FEED_SCHEMA.names)
    landing = os.path.join(scratch, "landing")
    out = None
    for _ in _land(feed, "arrived_at", "batch_id", landing, _middle(feed, "arrived_at")):
        out = S.stream_feed_report(spark, landing + "/*", os.path.join(scratch, "job"))
    assert spark_rows(out) == spark_rows(R.feed_consolidated_report(feed))


def test_stream_violations_and_members(spark, odd_dir, scratch):
    star, feed = read_star(spark, odd_dir), read_feed(spark, odd_dir).select(*M.FEED_SCHEMA.names)
    landing = os.path.join(scratch, "landing")
    viol = members = None
    for _ in _land(feed, "arrived_at", "batch_id", landing, _middle(feed, "arrived_at")):
        viol = S.stream_batch_violations(spark, landing + "/*", star, os.path.join(scratch, "v"))
        members = S.stream_new_members(spark, landing + "/*", star, os.path.join(scratch, "m"))
    rows = feed.select("batch_id", *M.WIDE_COLUMNS)
    assert spark_rows(viol) == spark_rows(Q.batch_violations(rows, ["batch_id"], star.state, star.education,
                                                             star.births))
    firsts = {(r.dimension, r.code): (r.first_arrived_at, r.first_batch_id) for r in members.collect()}
    for row in feed.filter(F.col("year").isNotNull()).join(star.year, "year", "left_anti").collect():
        at, b = firsts[("year_data", str(row.year))]
        assert (at, b) <= (row.arrived_at, row.batch_id)
