"""Near-duplicate vectors by product quantisation with an exact check.

Vectors are filed in lists by their nearest coarse centre, and what remains
after the centre is coded piece by piece.  Every vector looks through the lists
nearest to it: distances read from a table of its pieces sort out most
candidates, and the cosine of the vectors themselves decides on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import staged
from vitalstar.llm.components import connected_components

#: Vectors that the centres and codes are fitted on; every vector is indexed.
SAMPLE = 20_000
#: Codes per piece of a vector.
CODES = 64
#: Indexed vectors of one list that a task compares at once; longer lists are split.
BLOCK = 2048
#: Vectors looked up at once.
LOOKUPS = 512


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def centres_of(rows: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    """k-means centres; fewer distinct rows than ``k`` give as many centres as there are."""
    rng = np.random.default_rng(seed)
    centres = np.unique(rows[rng.permutation(len(rows))[:k]], axis=0)
    for _ in range(rounds):
        own = nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        n = np.bincount(own, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class Quantiser:
    """Coarse centres, and per piece of the residual its codes' values."""

    coarse: np.ndarray
    codes: np.ndarray  # piece, code, dimension of the piece

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int, pieces: int, seed: int = 11) -> "Quantiser":
        coarse = centres_of(rows, lists, seed)
        rest = (rows - coarse[nearest(rows, coarse)]).reshape(len(rows), pieces, -1)
        books = [centres_of(rest[:, p], CODES, seed + p + 1) for p in range(pieces)]
        # Short books repeat their first code.
        return cls(coarse, np.stack([np.concatenate([b, np.repeat(b[:1], CODES - len(b), axis=0)]) for b in books]))

    def encode(self, rows: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes per row, and how far the coded vector lies from the real one."""
        rest = (rows - self.coarse[own]).reshape(len(rows), len(self.codes), -1)
        codes = np.stack([nearest(rest[:, p], book) for p, book in enumerate(self.codes)], axis=1)
        coded = np.stack([book[codes[:, p]] for p, book in enumerate(self.codes)], axis=1)
        return codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(axis=(1, 2)))

    def distances(self, rows: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distances of ``rows`` to coded vectors of one list, read from a table per row."""
        rest = (rows - self.coarse[centre]).reshape(len(rows), len(self.codes), -1)
        total = np.zeros((len(rows), len(codes)))
        for p, book in enumerate(self.codes):
            table = ((rest[:, p, None, :] - book[None]) ** 2).sum(axis=2)
            total += table[:, codes[:, p]]
        return np.sqrt(total)


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones filled with zeros."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    # Scaling first keeps squares of very small and very large values in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _probe_rows(batches: Iterator[pd.DataFrame], q: Quantiser, width: int, probes: int) -> Iterator[pd.DataFrame]:
    """Each vector once to be found, in its own list, and once per list it looks through."""
    for batch in batches:
        if not len(batch):
            continue
        rows = unit_rows(batch["embedding"], width)
        far = (q.coarse ** 2).sum(axis=1) - 2 * rows @ q.coarse.T
        lists = np.argsort(far, axis=1, kind="stable")[:, :probes].astype(np.int32)
        yield pd.DataFrame({"first_id": batch["first_id"], "copies": batch["copies"], "embedding": batch["embedding"],
                            "lists": list(lists)})


def _linked(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``near``'s pairs: one per row or column at most, not one per pair."""
    top = np.iinfo(np.int64).max
    right_low = np.where(near.any(axis=0), right, top)
    while True:
        left_low = np.where(near, right_low[None, :], top).min(axis=1)
        after = np.minimum(right_low, np.where(near, left_low[:, None], top).min(axis=0))
        if np.array_equal(after, right_low):
            break
        right_low = after
    a, b = left_low < top, right_low < top
    return np.concatenate([left[a], right[b]]), np.concatenate([left_low[a], right_low[b]])


def vector_links(vectors: DataFrame, q: Quantiser, width: int, min_cosine: float, probes: int) -> DataFrame:
    """Partial results of all lookups: ``id`` with ``n`` further links, or ``id`` linked to ``other``.

    ``vectors`` has distinct ``embedding`` values with ``first_id`` and ``copies``.
    A pair that both vectors find is counted once for each of them.
    """
    spark = vectors.sparkSession
    filed = staged(vectors.mapInPandas(
        lambda b: _probe_rows(b, q, width, probes),
        "first_id long, copies long, embedding array<float>, lists array<int>"), "vector-lists")
    # One row per coarse centre: how many blocks its list is split into.
    blocks = np.ones(len(q.coarse), dtype=int)
    for row in filed.groupBy(F.col("lists")[0].alias("l")).count().collect():
        blocks[row["l"]] = -(-row["count"] // BLOCK)
    split = F.array(*map(F.lit, blocks.tolist()))
    blocks_of = lambda c: F.element_at(split, c + 1)
    kept = filed.select("*", F.col("lists")[0].alias("list"), F.lit(0).alias("role")).withColumn(
        "block", F.pmod(F.xxhash64("first_id"), blocks_of(F.col("list"))).cast("int"))
    asking = filed.select("*", F.explode("lists").alias("list"), F.lit(1).alias("role")).select(
        "*", F.explode(F.sequence(F.lit(0), blocks_of(F.col("list")) - 1)).alias("block"))
    limit = np.sqrt(2 - 2 * min_cosine)

    def compare(block: pd.DataFrame, asking: pd.DataFrame, centre: int) -> Iterator[pd.DataFrame]:
        rows, asked = unit_rows(block["embedding"], width), unit_rows(asking["embedding"], width)
        codes, error = q.encode(rows, np.full(len(rows), centre))
        ids, own = block["first_id"].to_numpy(), asking["first_id"].to_numpy()
        # A coded vector lies off the real one by a known error, so this loses no pair.
        near = q.distances(asked, centre, codes) <= limit + error[None, :] + 1e-9
        near &= own[:, None] != ids[None, :]
        i, j = np.nonzero(near)
        same = block["embedding"].str.len().to_numpy()[j] == asking["embedding"].str.len().to_numpy()[i]
        near[i, j] = (np.einsum("ij,ij->i", asked[i], rows[j]) >= min_cosine) & same
        if not near.any():
            return
        # Vectors that do not look through the other's list learn of the link here.
        looks = np.stack(block["lists"].to_numpy())
        homes = np.array([x[0] for x in asking["lists"]])
        unaware = near & ~(looks[None, :, :] == homes[:, None, None]).any(axis=2)
        n = np.concatenate([near @ block["copies"].to_numpy(), asking["copies"].to_numpy() @ unaware])
        both = np.concatenate([own, ids])
        yield pd.DataFrame({"id": both[n > 0], "n": n[n > 0], "other": pd.array([None] * int((n > 0).sum()), dtype="Int64")})
        a, b = _linked(near, own, ids)
        yield pd.DataFrame({"id": a, "n": 0, "other": pd.array(b, dtype="Int64")})

    def lookup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by list and block, those to be found before those that ask."""
        key, block = None, pd.DataFrame()
        for batch in batches:
            for own, rows in batch.groupby(["list", "block"], sort=True):
                if own != key:
                    key, block = own, rows[:0]
                block = pd.concat([block, rows[rows["role"] == 0]]) if (rows["role"] == 0).any() else block
                asks = rows[rows["role"] == 1]
                for i in range(0, len(asks) if len(block) else 0, LOOKUPS):
                    yield from compare(block, asks[i:i + LOOKUPS], own[0])

    columns = ["list", "block", "role", "first_id", "copies", "embedding", "lists"]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return kept.select(*columns).union(asking.select(*columns)).repartition(partitions, "list", "block") \
        .sortWithinPartitions("list", "block", "role").mapInPandas(lookup, "id long, n long, other long")


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           min_cosine: float = 0.95, probes: int = 8, lists: int | None = None,
                           piece: int = 4) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked at a cosine of ``min_cosine`` or more; every reported
    link has been checked in double precision.  A link is missed only where
    neither vector is among the ``probes`` lists nearest to the other.  Null and
    zero vectors, those with null or non-finite components, and vectors of
    different length link with nothing.
    """
    own = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<float>").alias("embedding"))
    usable = F.coalesce(F.expr(
        "exists(embedding, v -> v <> 0) and forall(embedding, v -> v is not null and not isnan(v) "
        "and abs(v) < float('infinity'))"), F.lit(False))
    # Exact copies are one vector from here on.
    distinct = staged(own.filter(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    width = -(-width // piece) * piece
    sample = distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE).select("embedding").toPandas()
    q = Quantiser.fit(unit_rows(sample["embedding"], width), lists or min(1024, max(1, int(n ** 0.5))), width // piece)
    found = staged(vector_links(distinct, q, width, min_cosine, probes), "vector-links")
    groups = connected_components(found.filter("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy(F.col("id").alias("linked_id")).agg(F.sum("n").alias("n"))
    named = staged(
        distinct.join(counts, F.col("first_id") == F.col("linked_id"), "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select(F.col("embedding").alias("value"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id")), "vector-groups")
    joined = own.withColumn("usable", usable).join(named, F.col("usable") & (F.col("embedding") == F.col("value")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
