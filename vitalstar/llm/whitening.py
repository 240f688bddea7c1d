"""Whiten embeddings: project them on their principal components, each scaled to unit variance.

The covariance is summed in whole numbers of 1/1024, so the result doesn't
depend on the order of the rows or on how they are split into tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar.llm.common import column, staged
from vitalstar.llm.integer_spectrum import (
    combine, eigenvectors, largest_roots, polynomials_modulo, primes_needed,
)

#: Vector entries are counted in steps of 1/1024.
STEPS = 1024
#: Bits of a number that are multiplied at once, and rows at once: products summed so stay exact in doubles.
PART_BITS, ROWS = 20, 4096
#: Sums leave a task in parts of so many bits, which add up without overflow.
SUM_BITS, SUM_PARTS = 60, 4
#: Vector lengths that a task keeps sums of at once.
LENGTHS = 4


@dataclass(frozen=True)
class Components:
    """What whitening needs to know of the fitted vectors: their count, sums, axes and variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable(vector: Column) -> Column:
    """True if the vector and all its entries are there and finite, and fit a long in steps of 1/1024."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0 ** 53, F.lit(False))),
                      F.lit(False))


def whole_steps(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors.to_list()).astype(np.float64) * STEPS).astype(np.int64)


def products(steps: np.ndarray) -> np.ndarray:
    """The exact sum over rows of each two columns' product."""
    total = np.zeros((steps.shape[1],) * 2, object)
    for at in range(0, len(steps), ROWS):
        rest, sign, parts = np.abs(steps[at:at + ROWS]), np.sign(steps[at:at + ROWS]), []
        while rest.any():
            parts.append((sign * (rest & ((1 << PART_BITS) - 1))).astype(np.float64))
            rest >>= PART_BITS
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                total += (a.T @ b).astype(np.int64).astype(object) << PART_BITS * (i + j)
    return total


def _sum_parts(value: int) -> list[int]:
    """The number in parts of ``SUM_BITS`` bits, lowest first; the last one carries the sign."""
    low = [value >> SUM_BITS * i & ((1 << SUM_BITS) - 1) for i in range(SUM_PARTS - 1)]
    return [*low, value >> SUM_BITS * (SUM_PARTS - 1)]


def scatter_sums(vectors: DataFrame) -> DataFrame:
    """Per vector length: the count (i and j -1), sums (j -1) and products of entries, in parts of 60 bits."""
    names = [f"part{k}" for k in range(SUM_PARTS)]

    def rows(length: int, block: np.ndarray) -> pd.DataFrame:
        i, j = np.triu_indices(length + 1)
        return pd.DataFrame([(length, a - 1, b - 1, *_sum_parts(int(v))) for a, b, v in zip(i, j, block[i, j])],
                            columns=["length", "i", "j", *names])

    def summed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, same in batch["vector"].groupby(batch["vector"].map(len)):
                steps = whole_steps(same)
                # A column of ones in front makes the count and the sums products too.
                block = products(np.column_stack([np.ones(len(steps), np.int64), steps]))
                if length not in kept and len(kept) >= LENGTHS:
                    yield from (rows(*one) for one in kept.items())
                    kept = {}
                kept[length] = kept.get(length, 0) + block
        yield from (rows(*one) for one in kept.items())

    schema = "length int, i int, j int, " + ", ".join(f"{n} long" for n in names)
    sums = [F.sum(F.col(n).cast("decimal(19,0)")).alias(n) for n in names]
    return vectors.mapInPandas(summed, schema).groupBy("length", "i", "j").agg(*sums)


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients, highest power first; each task reduces the matrix modulo some of the primes."""
    primes = primes_needed(matrix)
    shared = spark.sparkContext.broadcast(matrix)

    def reduced(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            residues = polynomials_modulo(shared.value, batch["prime"].to_list())
            yield pd.DataFrame({"prime": batch["prime"], "residues": list(residues)})

    found = spark.createDataFrame([(p,) for p in primes], "prime long").mapInPandas(
        reduced, "prime long, residues array<long>").collect()
    return combine(np.array([r["residues"] for r in found], object), [r["prime"] for r in found])


def fit(embeddings: DataFrame, count: int = 8, vector: str = "embedding") -> Components | None:
    """The ``count`` components of largest variance, or as many as vary at all; None without a usable vector.

    Where vectors differ in length, the most frequent length counts, of equally
    frequent ones the longest.
    """
    own = column(embeddings, vector)
    sums = staged(scatter_sums(embeddings.where(usable(own)).select(own.alias("vector"))), "scatter-sums")
    # The count's upper parts are zero.
    most = sums.where("i = -1 AND j = -1").orderBy(F.desc("part0"), F.desc("length")).first()
    if most is None:
        return None
    length = most["length"]
    block = np.zeros((length + 1,) * 2, object)
    for _, i, j, *parts in sums.where(F.col("length") == length).collect():
        block[i + 1, j + 1] = block[j + 1, i + 1] = sum(int(p) << SUM_BITS * k for k, p in enumerate(parts))
    n, totals = int(block[0, 0]), block[0, 1:]
    scatter = n * block[1:, 1:] - np.multiply.outer(totals, totals)
    trace = int(np.trace(scatter)) if length else 0
    roots = largest_roots(characteristic_polynomial(embeddings.sparkSession, scatter), count) if trace else []
    return Components(n, totals, eigenvectors(scatter, roots),
                      np.array([float(r / n ** 2) for r in roots]), np.array([float(r / trace) for r in roots]))


def project(embeddings: DataFrame, fitted: Components, vector: str = "embedding", into: str = "white") -> DataFrame:
    """Usable vectors of the fitted length, with the struct column ``into``, which replaces one of that name.

    Its fields: ``deviation``, n squared times the squared distance from the mean in steps of
    1/1024 (exact), and ``components``, the whitened coordinates.
    """
    n, sums = fitted.n, fitted.sums
    mean = np.array([float(s // n) + s % n / n for s in sums])
    scaled = fitted.axes.T / np.sqrt(fitted.variances)
    most = max(map(abs, sums), default=0)

    @F.pandas_udf("deviation decimal(38,0), components array<double>")
    def white(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"deviation": [], "components": []})
        steps = whole_steps(vectors)
        bound = n * int(np.abs(steps).max(initial=0)) + most
        exact = np.int64 if bound ** 2 * max(1, len(sums)) < 1 << 63 else object
        apart = steps.astype(exact) * n - sums.astype(exact)
        deviation = [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]
        return pd.DataFrame({"deviation": deviation, "components": list((steps - mean) @ scaled)})

    own = column(embeddings, vector)
    return embeddings.where(usable(own) & (F.size(own) == len(sums))).withColumn(into, white(own))


def identity_error(components: DataFrame, count: int) -> float:
    """The largest absolute entry of the whitened coordinates' covariance minus the identity."""
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    found = components.agg(*[F.covar_pop(F.col("components")[i], F.col("components")[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whitened_components(embeddings: DataFrame, count: int = 8, vec_id: str = "vec_id",
                        vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened coordinate and how good the whitening is.

    Left out are vectors that are null, hold a null or non-finite entry or one
    beyond 2^53, or differ in length from most others.  Repeated rows count as
    often as they stand.  Components without variance don't exist: equal
    vectors, a single one or an empty table give no rows.  ``deviation`` is
    null where it exceeds a long.  Other columns are not read.
    """
    source = embeddings.select(column(embeddings, vec_id).alias("vec_id"), column(embeddings, vector).alias("vector"))
    fitted = fit(source, count, "vector")
    if fitted is None or not len(fitted.variances):
        return source.where("false").selectExpr(
            "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained",
            "0D AS identity_error")
    rows = staged(project(source, fitted, "vector").select("vec_id", "white.*"), "whitened")
    error = identity_error(rows, len(fitted.variances))
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    return rows.select("vec_id", "deviation", F.posexplode("components").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
