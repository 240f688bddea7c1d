"""Pack tokenised documents into training sequences of one fixed length.

Each task packs the documents that it reads, block by block, so nothing is
shuffled and a lost task repeats only its own work.  Within a block,
Karmarkar-Karp differencing spreads the documents that fit a window over
windows of near-equal fill.  Longer documents give full windows first; what is
left of them tops up the others, so only a task's last windows need padding.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstar.llm.chunk_tokens import chunk_tokens

#: Tokens packed together; a bound on memory and on the time that differencing takes.
BLOCK_TOKENS = 500_000
#: Texts encoded at once.
TEXTS = 1_000

Piece = tuple[int, int, int, int, int]


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Spread items over windows so that the windows' sums are nearly equal; gives each item's window.

    Karmarkar-Karp: at first each item is a partition of its own, alone in one
    window.  The two partitions with the largest difference between windows
    merge, the fullest window of one with the emptiest of the other, until one
    is left.  A window's items form a chain from ``first`` to ``last``.
    """
    after = np.full(len(sizes), -1)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, np.int64)
        first = np.full(windows, -1)
        sums[0], first[0] = size, i
        heap.append((-size, i, sums, first, first))
    heapq.heapify(heap)
    merged = len(heap)
    while len(heap) > 1:
        _, _, sums, first, last = heapq.heappop(heap)
        _, _, other, first_other, last_other = heap[0]
        first_other, last_other = first_other[::-1], last_other[::-1]
        chained = (last >= 0) & (first_other >= 0)
        after[last[chained]] = first_other[chained]
        first = np.where(first >= 0, first, first_other)
        last = np.where(last_other >= 0, last_other, last)
        sums = sums + other[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        heapq.heapreplace(heap, (-int(sums[0]), merged, sums, first[order], last[order]))
        merged += 1
    window = np.zeros(len(sizes), np.int64)
    at, number = (heap[0][3] if heap else np.zeros(0, np.int64)), np.arange(windows)
    while len(at):
        number, at = number[at >= 0], at[at >= 0]
        window[at] = number
        at = after[at]
    return window


def balanced(sizes: np.ndarray, windows: int, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's window and the windows' sums; one window more whenever one exceeds the capacity."""
    while True:
        window = difference(sizes, windows)
        sums = np.zeros(windows, np.int64)
        np.add.at(sums, window, sizes)
        if sums.max(initial=0) <= capacity:
            return window, sums
        windows += 1


class Packer:
    """Packs numbered documents of given lengths; pieces are (document, start, length, sequence, offset)."""

    def __init__(self, capacity: int, block: int = BLOCK_TOKENS):
        self.capacity, self.block = capacity, block
        self.whole: list[tuple[int, int]] = []
        self.rests: deque[tuple[int, int, int]] = deque()
        self.waiting = self.sequences = 0

    def add(self, document: int, length: int) -> list[Piece]:
        """Take one document; gives the pieces that are settled by now."""
        full = 0 if length <= self.capacity else length // self.capacity
        settled = []
        for start in range(0, full * self.capacity, self.capacity):
            settled.append((document, start, self.capacity, self.sequences, 0))
            self.sequences += 1
        rest = length - full * self.capacity
        if full and rest:
            self.rests.append((document, full * self.capacity, rest))
        elif rest:
            self.whole.append((document, rest))
        self.waiting += rest
        return settled + (self.pack() if self.waiting >= self.block else [])

    def pack(self, last: bool = False) -> list[Piece]:
        """Pack what waits; unless it is the last call, rests that fill no window wait on."""
        windows = max(1, -(-self.waiting // self.capacity) if last else self.waiting // self.capacity)
        if not self.waiting:
            return []
        sizes = np.array([length for _, length in self.whole], np.int64)
        window, sums = balanced(sizes, windows, self.capacity)
        fill = [0] * len(sums)
        pieces = []
        for (document, length), w in zip(self.whole, window.tolist()):
            pieces.append((document, 0, length, self.sequences + w, fill[w]))
            fill[w] += length
        for w in range(len(fill)):
            while fill[w] < self.capacity and self.rests:
                document, start, rest = self.rests.popleft()
                taken = min(rest, self.capacity - fill[w])
                pieces.append((document, start, taken, self.sequences + w, fill[w]))
                fill[w] += taken
                if taken < rest:
                    self.rests.appendleft((document, start + taken, rest - taken))
        self.whole = []
        self.waiting = sum(rest for _, _, rest in self.rests)
        self.sequences += sum(map(bool, fill))
        return pieces


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every whole text's tokens into pieces that fill sequences of ``capacity`` tokens.

    A document's tokens are its text's, then ``end_id``; a null or empty text
    has only that one.  One row per piece: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``ids`` (binary, 32 bits each, lowest byte
    first), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Documents that fit a sequence stay whole.  Rows that share a ``doc_id``, or
    have none, are packed as documents of their own; an empty table gives no
    rows.  Which documents meet in a sequence depends on how the table is split
    into tasks.  Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([
        source.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("start", "length")),
        T.StructField("ids", T.BinaryType()),
        *(T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")),
    ])

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = chunk_tokens(shared.value)
        packer = Packer(capacity)
        # As monotonically_increasing_id does: the task's number above, a count below.
        first = TaskContext.get().partitionId() << 33
        held: dict[int, tuple[object, np.ndarray]] = {}
        number = 0

        def rows(pieces: list[Piece], kind: pa.DataType) -> pa.RecordBatch:
            columns = [[held[d][0].as_py() for d, *_ in pieces], [s for _, s, *_ in pieces], [p[2] for p in pieces],
                       [held[d][1][s:s + n].tobytes() for d, s, n, *_ in pieces],
                       [len(held[d][1]) for d, *_ in pieces], [first + p[3] for p in pieces], [p[4] for p in pieces]]
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                for key, ids in zip(part.column(0), own.encode_all(part.column(1).to_pylist())):
                    held[number] = key, np.append(ids, np.uint32(end_id)).astype("<u4")
                    pieces = packer.add(number, len(held[number][1]))
                    number += 1
                    if pieces:
                        yield rows(pieces, kind)
                    if not packer.whole:
                        waiting = {d for d, *_ in packer.rests}
                        held = {d: kept for d, kept in held.items() if d in waiting}
        if pieces := packer.pack(last=True):
            yield rows(pieces, kind)

    return source.mapInArrow(packed, schema)


def packing_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """The pieces of ``pack_documents`` with a checksum in place of their ids."""
    return pack_documents(docs, tokenizer_json).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
