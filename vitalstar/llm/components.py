"""Connected components of a distributed edge list.

Alternates two steps until the edges no longer change: every node hands its
larger neighbours the smallest node it knows, then its smaller ones.  Each step
keeps the components and flattens them, so a chain of n nodes needs about
log(n) passes.  Edges, labels and components stay in Spark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import staged


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a pass changed anything."""
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (longs ``a``, ``b``) with its component's smallest node.

    Returns ``node``, ``component``; one row per node that has an edge to
    another node.  Repeated edges, both directions and self-loops are allowed;
    rows with a null end are ignored.  No edges give no rows.

    The minima are written before they are joined back, so a node with very
    many neighbours meets a plain join whose partitions Spark can split.
    """
    e = staged(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = _fingerprint(e)
    while before[0]:
        # Larger neighbours get the smallest node of the neighbourhood.
        lows = staged(
            e.union(e.select("b", "a")).groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("low")).withColumn("low", F.least("node", "low")),
            "components",
        )
        large = staged(
            e.join(lows, e.b == lows.node).select(e.a, F.col("low").alias("b"))
            .filter("a != b").distinct(),
            "components",
        )
        # Smaller neighbours get the smallest of them; so does the node itself.
        least = staged(large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")), "components")
        small = large.join(least, large.a == least.node).select(large.b.alias("a"), F.col("low").alias("b"))
        e = staged(
            small.filter("a != b").union(least.select("node", "low")).distinct(), "components")
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        e.select("b", "b")).distinct()
