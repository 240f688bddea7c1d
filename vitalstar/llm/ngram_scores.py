"""Language-model scores of documents by stupid backoff on the corpus's own counts.

A word after another scores count(pair) / count(first word) if several
documents hold the pair, else ``BACKOFF`` times the word's own share of all
words.  Words are known by a 64-bit hash.  Tables hold the counts of all
words and of all pairs that several documents hold; they are joined to the
words and pairs of the texts, and what these score is summed per document.

A document's score is what its words would have by backoff alone, plus what
each known pair gains over that.  So only known pairs have to meet both tables.

Pairs take far more room than the texts.  They are therefore counted and joined
in ``PARTS`` by their hash, one part after the other, so that only one part's
shuffle files lie on the executors' disks at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import column, staged, utf8

BACKOFF = 0.4
#: Parts that the pairs are split into by their hash.
PARTS = 3
#: Characters of text that are hashed at once, and pairs that are handed over at once.
CHARACTERS = 1 << 19
ROWS = 1 << 20

SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """For each number another one that looks random (SplitMix64)."""
    x = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


#: A random number for each byte; A-Z have those of a-z, and spaces have 0.
BYTES = np.where(SPACES, np.uint64(0), _mixed(np.array(list(bytes(range(256)).lower())) + 1))


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The signed 64-bit hash of every word of some texts, and the number of the text that it stands in.

    Each byte's random number is multiplied by an odd one for its place in the
    word; their sum is the word's hash.  So all words are hashed together.
    """
    raw = [utf8(text) for text in texts]
    data = np.frombuffer(b" ".join(raw), np.uint8)
    space = SPACES[data]
    first = np.flatnonzero(~space & np.append(True, space[:-1])[:len(space)])
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = data[first[0]:]
    lengths = np.diff(first, append=first[0] + len(data))  # With the spaces behind, which add nothing.
    place = np.arange(len(data), dtype=np.int32) - np.repeat((first - first[0]).astype(np.int32), lengths)
    factors = _mixed(np.arange(1, lengths.max() + 1)) | np.uint64(1)
    hashes = _mixed(np.add.reduceat(BYTES[data] * factors[place], first - first[0]))
    ends = np.cumsum([len(text) + 1 for text in raw])
    return hashes.view(np.int64), np.searchsorted(ends, first, side="right")


def _hashed(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of some rows at a time: their ``document``, the number of their row within the task, and their hash."""
    seen = 0
    for batch in batches:
        for _, rows in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // CHARACTERS):
            words, row = word_hashes(rows["text"])
            yield rows["document"].to_numpy()[row], row + seen, words
            seen += len(rows)


def _counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, _, words in _hashed(batches):
        yield pd.DataFrame(dict(zip(("word", "n"), np.unique(words, return_counts=True))))


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows by these columns, and where in it each distinct row begins."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for values in columns:
        new[1:] |= np.diff(values[order]) != 0
    return order, np.flatnonzero(new)


def _words_of_documents(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row's distinct words and how many times they stand in it."""
    for document, row, words in _hashed(batches):
        order, starts = _runs(row, words)
        yield pd.DataFrame({"document": document[order][starts], "word": words[order][starts], "times": np.diff(starts, append=len(order))})


def pair_key(first: Column, second: Column) -> Column:
    """One number for a pair of word hashes; their order counts."""
    return F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63)).bitwiseXOR(second)


def _neighbours(batches: Iterable[pd.DataFrame], part: int) -> Iterator[tuple[np.ndarray, ...]]:
    """One part of the pairs of neighbouring words, many at a time: ``document``, row, first word, second word, key as by ``pair_key``."""
    waiting, n = [], 0
    for document, row, words in _hashed(batches):
        first, second = words[:-1].view(np.uint64), words[1:].view(np.uint64)
        key = (first << np.uint64(1) | first >> np.uint64(63)) ^ second
        own = np.flatnonzero((row[1:] == row[:-1]) & (key % np.uint64(PARTS) == part))
        waiting.append((document[own], row[own], words[own], words[own + 1], key[own].view(np.int64)))
        n += len(own)
        if n >= ROWS:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting, n = [], 0
    if n:
        yield tuple(map(np.concatenate, zip(*waiting)))


def _counted_pairs(part: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Distinct pairs of some rows with their count and ``holders``: 1 if one row holds the pair, 2 for several."""
    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, row, first, second, key in _neighbours(batches, part):
            order, starts = _runs(key)
            several = np.minimum.reduceat(row[order], starts) != np.maximum.reduceat(row[order], starts)
            yield pd.DataFrame({"first": first[order][starts], "second": second[order][starts],
                                "together": np.diff(starts, append=len(order)), "holders": 1 + several.astype(np.int64)})
    return counted


def _keyed_pairs(part: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One row per pair as it stands, with its key as ``pair_key`` gives it."""
    def keyed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for document, _, _, _, key in _neighbours(batches, part):
            yield pd.DataFrame({"document": document, "pair": key})
    return keyed


def in_memory(table: DataFrame) -> DataFrame:
    """A table of counts, to be looked up in memory by each task: its part is small, and the rows that it meets need no sorting."""
    return table.hint("shuffle_hash")


def log_likelihood(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", backoff: float = BACKOFF) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_known_pairs``, ``log_score`` and ``score_per_word``.

    One row per input row.  A pair is known when at least two rows hold it, so no
    document vouches for its own text, though a repeated row does.  Null and empty texts have no words, a ``log_score`` of
    0 and a null ``score_per_word``.  An empty table gives no rows; other
    columns are not read.
    """
    own = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text")).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    texts = own.select("document", "text")
    words = staged(texts.mapInPandas(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts", free=True)
    total = words.agg(F.sum("n")).first()[0] or 1
    nothing = F.lit(0).cast("long")
    own_words = texts.mapInPandas(_words_of_documents, "document long, word long, times long")
    unigrams = own_words.join(in_memory(words.select("word", F.log("n").alias("log_n"))), "word").groupBy("document").agg(
        F.sum(F.col("times") * F.col("log_n")).alias("score"), F.sum("times").alias("n_words"), nothing.alias("known"), nothing.alias("copies"))

    gain = F.log(F.col("together") / F.col("n_first")) - F.log(backoff * F.col("n_second") / F.lit(float(total)))

    def gains(part: int) -> DataFrame:
        held = texts.mapInPandas(_counted_pairs(part), "first long, second long, together long, holders long").groupBy("first", "second").agg(
            F.sum("together").alias("together"), F.sum("holders").alias("holders")).filter("holders > 1")
        table = (held.join(in_memory(words.toDF("first", "n_first")), "first").join(in_memory(words.toDF("second", "n_second")), "second")
                 .select(pair_key(F.col("first"), F.col("second")).alias("pair"), gain.alias("gain")))
        return texts.mapInPandas(_keyed_pairs(part), "document long, pair long").join(in_memory(table), "pair").groupBy("document").agg(
            F.sum("gain").alias("score"), nothing.alias("n_words"), F.count("*").alias("known"), nothing.alias("copies"))

    # Equal rows were summed together, so each gets its part.
    ids = own.select("doc_id", "document")
    copies = ids.groupBy("document").agg(F.lit(0.0).alias("score"), nothing.alias("n_words"), nothing.alias("known"), F.count("*").alias("copies"))
    parts = [staged(gains(part), "pair-gains", free=True) for part in range(PARTS)]
    sums = reduce(DataFrame.unionByName, [*parts, unigrams, copies]).groupBy("document").agg(
        *[F.sum(c).alias(c) for c in ("score", "n_words", "known", "copies")])
    part = {c: (F.col(c) / F.col("copies")).cast("long") for c in ("n_words", "known")}
    n = F.col("n_words")
    by_backoff = F.greatest(n - 1, F.lit(0)) * math.log(backoff) - n * math.log(total)
    return ids.join(sums.withColumns(part), "document").select(
        "doc_id", "n_words", F.col("known").alias("n_known_pairs"),
        (by_backoff + F.col("score") / F.col("copies")).alias("log_score")).withColumn(
        "score_per_word", F.when(n > 0, F.col("log_score") / n))
