"""Removal of lines that many documents share.

Every document sends one row per distinct line key: the key's hash, the
document and the line's places.  The rows are range-partitioned by hash,
document and first place and sorted alike, so that a key held by a third of all
documents spreads over many partitions and each partition streams past its keys
in order, holding back only the few rows that may still turn out rare.  The
result is a compressed bitmap of kept lines per document; texts are not moved
to find it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import staged, unused_name, utf8

ROWS = "doc long, hash long, lines binary, first_line int, n_docs long, edge boolean"


def line_keys(text: str | None) -> list[bytes]:
    """The key of each line: stripped of white space at both ends, A to Z in lower case."""
    return [line.strip() for line in utf8(text).lower().split(b"\n")]


def pack(flags: np.ndarray) -> bytes:
    """A bitmap of the flags, compressed."""
    return zlib.compress(np.packbits(flags).tobytes(), 1)


def unpack(bitmap: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8), count=n).astype(bool)


def _key_rows(batches: Iterator[pd.DataFrame], min_key: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs, hashes, firsts, lines = [], [], [], []
        for doc, text in zip(batch["doc"], batch["text"]):
            places: dict[bytes, list[int]] = {}
            for i, key in enumerate(line_keys(text)):
                if len(key) >= min_key and (min_key < 2 or len(key.decode("utf-8", "surrogatepass")) >= min_key):
                    places.setdefault(key, []).append(i)
            for key, own in places.items():
                docs.append(doc)
                hashes.append(xxhash.xxh3_64_intdigest(key))
                firsts.append(own[0])
                lines.append(np.array(own, dtype="<i4").tobytes())
        yield pd.DataFrame({"doc": np.array(docs, dtype=np.int64),
                            "hash": np.array(hashes, dtype=np.uint64).view(np.int64),
                            "first_line": np.array(firsts, dtype=np.int32), "lines": lines})


def _frame(rows: pd.DataFrame, edge: bool, leads: np.ndarray | None = None) -> pd.DataFrame:
    """Rows to return; those that ``leads`` marks hold their key's first occurrence and name its place."""
    first_line = pd.array([None] * len(rows), dtype="Int32")
    for i in np.flatnonzero(leads) if leads is not None else ():
        first_line[i] = _first_line(rows["lines"].iloc[i])
    return pd.DataFrame({"doc": rows["doc"].astype("Int64"), "hash": rows["hash"], "lines": rows["lines"],
                         "first_line": first_line, "n_docs": pd.array([None] * len(rows), dtype="Int64"), "edge": edge})


def _first_line(lines: bytes) -> int:
    return int.from_bytes(lines[:4], "little")


def _stream_keys(batches: Iterator[pd.DataFrame], min_docs: int) -> Iterator[pd.DataFrame]:
    """Pass sorted rows once; return those of frequent keys.

    Only the first and the last key of a partition can go on in another one.
    Their rows come back marked ``edge`` unless this partition alone shows them
    frequent, with one more row per edge key that holds its count and its first
    occurrence here.
    """
    first = current = None
    leads: dict[int, tuple[int, int]] = {}  # document and line of the edge keys' first occurrences
    passed = 0  # rows of the current key that have gone out already
    held = pd.DataFrame()
    edges: dict[int, int] = {}
    for batch in batches:
        if not len(batch):
            continue
        rows = pd.concat([held, batch], ignore_index=True) if len(held) else batch
        hashes = rows["hash"].to_numpy()
        if first is None:
            first = current = hashes[0]
            leads[first] = int(rows["doc"].iloc[0]), _first_line(rows["lines"].iloc[0])
        starts = np.concatenate(([0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1))
        lengths = np.diff(np.concatenate((starts, [len(hashes)])))
        totals = lengths.copy()
        if hashes[0] == current:
            totals[0] += passed
        elif current == first:
            edges[first] = passed
        if first == hashes[0] and len(starts) > 1:
            edges[first] = int(totals[0])
        frequent = np.repeat(totals >= min_docs, lengths)
        # Where the first key began is known only from all partitions together.
        begins = np.zeros(len(hashes), dtype=bool)
        begins[starts] = hashes[starts] != first
        if hashes[0] == current and passed:
            begins[0] = False
        yield _frame(rows[frequent], False, begins[frequent])
        if len(starts) > 1 and hashes[0] == first and totals[0] < min_docs:
            yield _frame(rows[:lengths[0]], True)
        if begins[starts[-1]]:
            last = rows.iloc[starts[-1]]
            leads = {first: leads[first], hashes[-1]: (int(last["doc"]), _first_line(last["lines"]))}
        current = hashes[-1]
        if totals[-1] >= min_docs:
            passed, held = int(totals[-1]), rows[:0]
        else:
            passed, held = 0, rows[starts[-1]:]
    if first is None:
        return
    edges[current] = passed + len(held)
    if len(held):
        yield _frame(held, True)
    yield pd.DataFrame({"doc": [leads[key][0] for key in edges], "hash": list(edges), "lines": None,
                        "first_line": [leads[key][1] for key in edges],
                        "n_docs": pd.array(list(edges.values()), dtype="Int64"), "edge": True})


def shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_docs: int = 10, min_key: int = 1) -> DataFrame:
    """Per document with shared lines: ``doc`` and ``lines``, their places as packed integers.

    A line is shared when at least ``min_docs`` documents hold its key and the
    key has at least ``min_key`` code points.  ``firsts`` are the places where a
    key stands for the first time, by document and line.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).filter("doc is not null") \
        .mapInPandas(lambda b: _key_rows(b, min_key), "doc long, hash long, first_line int, lines binary")
    # Written first: finding the ranges samples the rows, which would otherwise read all texts twice.
    order = ["hash", "doc", "first_line"]
    found = staged(
        staged(keyed, "line-keys").repartitionByRange(partitions, *order).sortWithinPartitions(*order)
        .select("doc", "hash", "lines").mapInPandas(lambda b: _stream_keys(b, min_docs), ROWS), "shared-lines")
    # At most two edge keys per partition, so this table is small whatever the input.
    edges = found.filter("edge and n_docs is not null").groupBy(F.col("hash").alias("edge_hash")) \
        .agg(F.sum("n_docs").alias("n"), F.min(F.struct("doc", "first_line")).alias("lead")).filter(F.col("n") >= min_docs)
    late = found.filter("edge and n_docs is null").join(F.broadcast(edges), F.col("hash") == F.col("edge_hash"), "left_semi")
    leads = edges.select("lead.doc", F.lit(None).cast("binary").alias("lines"), "lead.first_line")
    return found.filter("not edge").union(late).select("doc", "lines", "first_line").union(leads) \
        .groupBy("doc").agg(F.collect_list("lines").alias("lines"), F.collect_list("first_line").alias("firsts"))


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_docs: int = 10, min_key: int = 1, keep_first: bool = False) -> DataFrame:
    """Per document with shared lines: ``doc``, ``n_dropped`` and ``dropped``, a compressed bitmap by line.

    Bits are set for lines to drop; a document without a row keeps all lines.
    With ``keep_first`` every shared line stays where it stands first.
    """

    @F.pandas_udf("n_dropped long, dropped binary")
    def bitmap(places: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        rows = []
        for own, kept in zip(places, firsts):
            lines = np.frombuffer(b"".join(own), dtype="<i4")
            flags = np.zeros(int(lines.max()) + 1, dtype=bool)
            flags[lines] = True
            flags[np.asarray(kept, dtype=np.int64)] = False
            rows.append((int(flags.sum()), pack(flags)))
        return pd.DataFrame(rows, columns=["n_dropped", "dropped"])

    firsts = F.col("firsts") if keep_first else F.array().cast("array<int>")
    return shared_lines(docs, doc_id, text, min_docs, min_key).select("doc", bitmap("lines", firsts).alias("b")) \
        .select("doc", "b.*")


def without_lines(text: str | None, dropped: bytes | None) -> str | None:
    """The text without the lines whose bit is set; the others stay, joined by line breaks."""
    if dropped is None or text is None:
        return text
    lines = text.split("\n")
    flags = unpack(dropped, len(lines))
    return "\n".join([line for line, drop in zip(lines, flags) if not drop])


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame, doc_id: str) -> tuple[DataFrame, str]:
    doc, dropped = unused_name(docs, "bitmap_doc"), unused_name(docs, "bitmap")
    # Bitmaps grow with the documents, so they are never broadcast.
    named = bitmaps.select(F.col("doc").alias(doc), F.col("dropped").alias(dropped)).hint("merge")
    return docs.join(named, F.col(doc_id) == F.col(doc), "left").drop(doc), dropped


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_docs: int = 10, min_key: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` with its texts freed of shared lines; all rows and columns stay.

    With ``keep_first`` each shared line stays once, in the document with the
    smallest id that holds it, so no text is lost with its last copy.  Null texts stay null.  Rows with a null id take no part and keep their text.
    """
    bitmaps = staged(keep_bitmaps(docs, doc_id, text, min_docs, min_key, keep_first), "line-bitmaps")
    joined, dropped = _with_bitmaps(docs, bitmaps, doc_id)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, maps: pd.Series) -> pd.Series:
        return pd.Series([without_lines(t, m) for t, m in zip(texts, maps)], dtype=object)

    kept = F.when(F.col(dropped).isNull(), F.col(text)).otherwise(cut(F.col(text), F.col(dropped)))
    return joined.withColumn(text, kept).select(*[F.col(f"`{c}`") for c in docs.columns])


def line_dedup_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       min_docs: int = 10, min_key: int = 1) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines`` before, ``n_dropped`` and the kept text's SHA-256.

    A null or empty text is one empty line, whose key is too short to be shared.
    """
    bitmaps = staged(keep_bitmaps(docs, doc_id, text, min_docs, min_key), "line-bitmaps")
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    joined, dropped = _with_bitmaps(own, bitmaps, "doc_id")

    @F.pandas_udf("n_lines long, n_dropped long, kept_sha256 string")
    def digest(texts: pd.Series, maps: pd.Series) -> pd.DataFrame:
        rows = []
        for t, m in zip(texts, maps):
            t = t or ""
            n = t.count("\n") + 1
            kept = without_lines(t, m)
            n_dropped = 0 if m is None else int(unpack(m, n).sum())
            rows.append((n, n_dropped, hashlib.sha256(utf8(kept)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_sha256"])

    return joined.select("doc_id", digest("text", F.col(dropped)).alias("d")).select("doc_id", "d.*")
