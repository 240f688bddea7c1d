"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is set when more than half of the document's word shingles
have it set in their XXH64 hash.  Documents whose fingerprints differ in at
most ``max_distance`` bits are linked.

Finding the links: a fingerprint is cut into so few segments that one of two
linked fingerprints' segments differs by at most one bit.  Each segment is
indexed once per bit position with that bit blanked, so two such segments share
an index key; fingerprints meet by equality on the key and every meeting is
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import staged, unused_name, utf8
from vitalstar.llm.components import connected_components

BITS = 64
#: Shingles whose bits are counted at once; bounds memory on very long texts.
BLOCK = 1 << 16
#: Fingerprints compared at once against the others of their index key.
COMPARE_BLOCK = 512


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned SimHash of one text; no words give zero."""
    words = utf8(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(joined, 42)]
    else:
        starts, at = [0], 0
        for word in words:
            at += len(word) + 1
            starts.append(at)
        hashes = [digest(joined[a:b - 1], 42) for a, b in zip(starts, starts[shingle_words:])]
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = np.array(hashes[i:i + BLOCK], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3,
                     name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a signed long column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.withColumn(name, simhash(F.col(text)))


def _roots(values: np.ndarray, max_distance: int) -> np.ndarray:
    """For each value, the index of the first value it reaches over links within ``values``."""
    roots = np.arange(len(values))
    while True:
        reached = roots.copy()
        for i in range(0, len(values), COMPARE_BLOCK):
            near = np.bitwise_count(values[i:i + COMPARE_BLOCK, None] ^ values[None, :]) <= max_distance
            reached[i:i + COMPARE_BLOCK] = np.where(near, roots[None, :], len(values)).min(axis=1)
        reached = reached[reached]
        if np.array_equal(reached, roots):
            return roots
        roots = reached


def _edges_of_runs(keys: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between values of equal (sorted) keys; a tree per linked group, not all pairs."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts = np.concatenate(([0], cuts))
    lengths = np.diff(np.concatenate((starts, [len(keys)])))
    two = starts[lengths == 2]
    near = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_distance]
    left, right = [values[near]], [values[near + 1]]
    for start, length in zip(starts[lengths > 2], lengths[lengths > 2]):
        own = values[start:start + length]
        roots = _roots(own, max_distance)
        linked = roots != np.arange(length)
        left.append(own[linked])
        right.append(own[roots[linked]])
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  Every pair within the
    distance is connected by the returned links, which form trees per index
    key rather than all pairs.
    """
    # One segment of two linked fingerprints differs by at most one bit.
    segments = max_distance // 2 + 1
    bounds = [round(i * BITS / segments) for i in range(segments + 1)]
    variants = F.array(*[
        F.struct(F.lit(bounds[s]).alias("low"), F.lit((1 << (bounds[s + 1] - bounds[s])) - 1).cast("long").alias("mask"),
                 F.lit(bit).alias("bit"))
        for s in range(segments) for bit in range(bounds[s], bounds[s + 1])
    ]) if segments > 1 else None
    if variants is None:
        low, mask = F.lit(0), F.lit(-1).cast("long")
        exploded = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
    else:
        exploded = prints.select("fingerprint", F.explode(variants).alias("v")).select(
            "fingerprint", F.col("v.bit").alias("bit"), F.col("v.low").alias("low"), F.col("v.mask").alias("mask"))
        low, mask = F.col("low"), F.col("mask")
    blanked = F.col("fingerprint").bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit)")))
    segment = F.call_function("shiftrightunsigned", blanked, low).bitwiseAND(mask)
    # Up to 58 bits of segment fit beside the bit's number; longer ones are hashed with it.
    widest = max(b - a for a, b in zip(bounds, bounds[1:]))
    key = (F.expr("shiftleft(cast(bit as long), 58)").bitwiseXOR(segment) if widest <= 58
           else F.xxhash64("bit", segment))
    indexed = exploded.select(key.alias("key"), "fingerprint")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((held_keys, batch["key"].to_numpy()))
            values = np.concatenate((held, batch["fingerprint"].to_numpy().view(np.uint64)))
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held_keys, held = keys[cut:], values[cut:]
            if cut:
                a, b = _edges_of_runs(keys[:cut], values[:cut], max_distance)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
        if len(held):
            a, b = _edges_of_runs(held_keys, held, max_distance)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return indexed.repartition(partitions, "key").sortWithinPartitions("key").mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long)
    and ``component_id``, the smallest document id of the group.  Null and
    empty texts have fingerprint zero and are linked like any other; an empty
    table gives no rows.  Rows with a null id keep a fingerprint and get the
    smallest id of their group, null if no member has one.
    """
    prints = staged(
        with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                         shingle_words=shingle_words).select("doc_id", "fingerprint"),
        "simhash")
    # Exact copies collapse here, so a large group of them is one fingerprint from now on.
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash")
    groups = connected_components(fingerprint_links(distinct, max_distance))
    rooted = staged(
        distinct.join(groups, distinct.fingerprint == groups.node, "left")
        .select("fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root")), "simhash")
    firsts = staged(rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")), "simhash")
    named = staged(rooted.join(firsts, "root").select("fingerprint", "component_id"), "simhash")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep one document of each group: the one with the smallest ``doc_id``.

    Rows with a null id cannot be told apart by it and are kept.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words, max_distance=max_distance)
    dropped = unused_name(docs, "dropped_id")
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias(dropped)).distinct()
    # The copies grow with the documents, so they are never broadcast.
    return docs.join(copies.hint("merge"), F.col("doc_id") == F.col(dropped), "left_anti")
