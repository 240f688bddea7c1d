"""Mixing document sources to target weights, with a limit on repetition.

Targets are found by capped water-filling: every source gets its weight's share
of the total, a source whose share exceeds its limit is clamped to it, and what
is left over is shared again by weight until no source is above its limit.

A source that needs f times its own size takes each document floor(f) times,
and a seeded part of them once more.  That part is the documents of lowest
seeded hash, up to the hash at which their sizes add up to the fraction, so the
result comes within one document's size of the target and does not depend on
how the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vitalstar.llm.common import WORD_PATTERN, staged, unused_name

#: Hash ranges per source; only the range in which the cut falls is looked at row by row.
RANGES = 1024


def word_count(text: Column) -> Column:
    """Number of words, long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def draw(doc_id: Column, seed: int) -> Column:
    """A document's seeded hash; the order in which documents are repeated."""
    return F.xxhash64(F.lit(seed).cast("long"), doc_id)


def fill_to_weights(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target`` to ``sources`` (one row each: ``weight``, ``cap``, both double).

    Each round clamps every source whose share is above its cap, which only
    raises the others' shares; it ends when no further source is clamped.  If
    all caps together are below ``total``, every source gets its cap.
    """
    level = 0.0
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.sum(F.when(full, F.col("cap"))).alias("clamped"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if not row["open"]:
            level = float("inf")
            break
        after = max(level, (total - (row["clamped"] or 0.0)) / row["open"])
        if after == level:
            break
        level = after
    share = F.col("cap") if level == float("inf") else F.least("cap", F.lit(level) * F.col("weight"))
    return sources.withColumn("target", share)


def mix_plan(sizes: DataFrame, weights: DataFrame, size_factor: float, max_epochs: float) -> DataFrame:
    """Per source: its size and target, the whole repetitions and the hash up to which one more is taken.

    ``sizes`` has ``source``, ``size`` and ``draw`` per document; ``weights``
    has ``source`` and ``weight``.  Null is a source of its own.
    """
    by_source = staged(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .join(weights.withColumnRenamed("source", "weight_of"), F.col("source").eqNullSafe(F.col("weight_of")))
        .select("source", F.col("weight").cast("double").alias("weight"), "source_size",
                (F.col("source_size") * F.lit(float(max_epochs))).alias("cap")), "mix-sources")
    total = by_source.agg(F.sum("source_size")).first()[0] or 0
    planned = fill_to_weights(by_source, total * size_factor).select(
        F.col("source").alias("plan_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("whole"),
    ).withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = staged(planned, "mix-targets")

    # Sizes by hash range first; the rows of one range per source then settle the exact cut.
    part = F.pmod(F.shiftrightunsigned("draw", 32), F.lit(RANGES))
    ranged = sizes.withColumn("part", part)
    per_part = ranged.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    below = F.sum("part_size").over(W.partitionBy("source").orderBy("part")) - F.col("part_size")
    cut = staged(
        per_part.withColumn("below", below).join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .filter((F.col("below") < F.col("extra")) & (F.col("below") + F.col("part_size") >= F.col("extra")))
        .select(F.col("source").alias("cut_source"), F.col("part").alias("cut_part"), "below", "extra"), "mix-cuts")
    order = W.partitionBy("source").orderBy("draw").rangeBetween(W.unboundedPreceding, W.currentRow)
    last = (
        ranged.join(cut, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("part") == F.col("cut_part")))
        .withColumn("reached", F.col("below") + F.sum("size").over(order) - F.col("size") / 2)
        .filter(F.col("reached") <= F.col("extra"))
        .groupBy(F.col("source").alias("last_source")).agg(F.max("draw").alias("last_draw"))
    )
    return staged(
        plan.join(cut.select("cut_source", "cut_part"), F.col("plan_source").eqNullSafe(F.col("cut_source")), "left")
        .join(last, F.col("plan_source").eqNullSafe(F.col("last_source")), "left")
        .select("plan_source", "source_size", "target", "whole", "cut_part", "last_draw"), "mix-plan")


def copies() -> Column:
    """How often the mix takes a document, from its ``draw`` and its source's plan."""
    part = F.pmod(F.shiftrightunsigned("draw", 32), F.lit(RANGES))
    once_more = (part < F.col("cut_part")) | ((part == F.col("cut_part")) & (F.col("draw") <= F.col("last_draw")))
    return (F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("long")).cast("long")


def repeating_weights(docs: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0), source: str = "source") -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating ``cycle``."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select(F.col(source).alias("source")).distinct().withColumn("place", place).select(
        "source", F.element_at(F.array(*map(F.lit, cycle)), (F.col("place") % len(cycle) + 1).cast("int")).alias("weight"))


def sized(docs: DataFrame, seed: int, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size`` in words and ``draw``; written once and reused."""
    return staged(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        draw(F.col(doc_id), seed).alias("draw")), "mix-sizes")


def mixed_sizes(docs: DataFrame, weights: DataFrame | None = None, size_factor: float = 1.5,
                max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """Per document: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and ``taken`` words.

    Null texts have size 0 and a null source is a source of its own.  Rows with
    equal ids are taken equally often.  An empty table gives no rows.
    """
    sizes = sized(docs, seed)
    plan = mix_plan(sizes, repeating_weights(sizes) if weights is None else weights, size_factor, max_epochs)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "size", "source_size", "target", (copies() * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size_factor: float = 1.5,
                max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, columns unchanged."""
    sizes = sized(docs, seed)
    plan = mix_plan(sizes, repeating_weights(sizes) if weights is None else weights, size_factor, max_epochs)
    names = docs.columns
    row = unused_name(docs, "document")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias(row), draw(F.col("doc_id"), seed).alias("draw"))
    joined = packed.join(plan, F.col(f"{row}.source").eqNullSafe(F.col("plan_source")))
    return joined.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies().cast("int")))).select(f"{row}.*")
