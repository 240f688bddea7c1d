"""Byte-pair encoding of whole texts with a trained vocabulary, and decoding back.

Merging a long piece uses a segment tree over the ranks of adjacent pairs: its
root names the leftmost pair of lowest rank, and a merge changes three leaves,
so a piece of n symbols takes O(n log n) steps whatever its length.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalstar.llm.common import sha256_text

#: A key above any pair's, for places where no pair can be merged.
NONE = 1 << 62
#: Chunks remembered per Python worker and generation.
REMEMBERED = 150_000
#: Pieces remembered likewise; many chunks share a piece and differ in punctuation.
REMEMBERED_PIECES = 200_000
#: Longer chunks and pieces are not remembered, and longer pieces are merged by a tree.
LONG = 64
#: Below this code point the letter tables of all Unicode versions in use agree.
STABLE = "\u0530"
#: White space as the tokenizer sees it; Python's own also counts these four controls.
CONTROLS = regex.compile("[\x1c-\x1f]")
SPACES = regex.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    spare = 256
    for b in range(256):
        if b not in letters:
            letters[b] = chr(spare)
            spare += 1
    return letters


class PairTree:
    """Keys of adjacent pairs, one leaf per symbol; the root holds the smallest key.

    A key is rank times the number of leaves plus position, so the smallest one
    is the leftmost pair of lowest rank.
    """

    def __init__(self, keys: list[int]):
        self.size = 1 << max(0, len(keys) - 1).bit_length()
        size = self.size
        self.nodes = nodes = [NONE] * size + keys + [NONE] * (size - len(keys))
        for i in range(size - 1, 0, -1):
            a, b = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = a if a < b else b

    def set(self, place: int, key: int) -> None:
        nodes = self.nodes
        i = place + self.size
        nodes[i] = key
        while i > 1:
            other = nodes[i ^ 1]
            if other < key:
                key = other
            i >>= 1
            if nodes[i] == key:
                return
            nodes[i] = key


def merge(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge adjacent symbols, lowest rank first and leftmost among equals, until no pair has a rank."""
    n = len(symbols)
    if n < 2:
        return symbols
    rank = ranks.get
    keys = []
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        r = rank(pair)
        keys.append(NONE if r is None else r * n + i)
    tree = PairTree(keys)
    nodes = tree.nodes
    symbols = symbols[:]
    following = list(range(1, n + 1))
    previous = list(range(-1, n - 1))
    while (key := nodes[1]) != NONE:
        i = key % n
        j = following[i]
        symbols[i] += symbols[j]
        symbols[j] = ""
        k = following[i] = following[j]
        if j < n - 1:
            tree.set(j, NONE)
        if k < n:
            previous[k] = i
            r = rank((symbols[i], symbols[k]))
            tree.set(i, NONE if r is None else r * n + i)
        else:
            tree.set(i, NONE)
        if (h := previous[i]) >= 0:
            r = rank((symbols[h], symbols[i]))
            tree.set(h, NONE if r is None else r * n + h)
    return [s for s in symbols if s]


def merge_short(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """What ``merge`` gives, by looking through all pairs before each merge: faster for the few symbols of a word."""
    rank = ranks.get
    symbols = symbols[:]
    found = [rank(pair, NONE) for pair in zip(symbols, symbols[1:])]
    while found and (least := min(found)) != NONE:
        i = found.index(least)
        symbols[i] += symbols.pop(i + 1)
        del found[i]
        if i < len(found):
            found[i] = rank((symbols[i], symbols[i + 1]), NONE)
        if i:
            found[i - 1] = rank((symbols[i - 1], symbols[i]), NONE)
    return symbols


class Encoder:
    """A lower-casing byte-level BPE with word ends, read from a tokenizer's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.word_end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**self.ids, **self.special}.items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        own = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = own.normalizer, own.pre_tokenizer
        self.letters = byte_letters()
        self.piece_ids: dict[str, list[int]] = {}
        self.recent: dict[str, tuple[int, str, str]] = {}
        self.older: dict[str, tuple[int, str, str]] = {}

    def _pieces(self, chunk: str) -> list[str]:
        """The chunk's normalised pieces, each byte written as its letter."""
        if chunk.isascii() or max(chunk) < STABLE:
            # A capital sigma has one lower case here, also at a word's end.
            plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
            pieces = self.pieces.findall(plain)
            if plain.isascii() and plain.isprintable():
                return pieces
            return ["".join([self.letters[b] for b in p.encode()]) for p in pieces]
        return [p for p, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(chunk))]

    def _piece_ids(self, piece: str) -> list[int]:
        found = self.piece_ids.get(piece)
        if found is None:
            symbols = list(piece)
            symbols[-1] += self.word_end
            found = [self.ids[s] for s in (merge_short if len(symbols) <= LONG else merge)(symbols, self.ranks)]
            if len(self.piece_ids) >= REMEMBERED_PIECES:
                self.piece_ids = {}
            if len(piece) <= LONG:
                self.piece_ids[piece] = found
        return found

    def _chunk(self, chunk: str) -> tuple[int, str, str]:
        """Token count, ids and tokens of a stretch without white space."""
        found = self.older.get(chunk)
        if found is None:
            ids = [i for piece in self._pieces(chunk) for i in self._piece_ids(piece)]
            found = len(ids), " ".join(map(str, ids)), self.decode(ids)
        if len(chunk) > LONG:
            return found
        if len(self.recent) >= REMEMBERED:
            self.older, self.recent = self.recent, {}
        self.recent[chunk] = found
        return found

    def encode_decoded(self, text: str | None) -> tuple[int, str, str]:
        """Number of tokens, the ids joined by spaces, and the decoded text."""
        count, ids, tokens = 0, [], []
        recent = self.recent
        for part in self.specials.split(text or "") if self.specials else [text or ""]:
            if part in self.special:
                count += 1
                ids.append(str(self.special[part]))
                tokens.append(part)
                continue
            for chunk in SPACES.split(part) if CONTROLS.search(part) else part.split():
                found = recent.get(chunk)
                if found is None:
                    found = self._chunk(chunk)
                    recent = self.recent
                if found[0]:
                    count += found[0]
                    ids.append(found[1])
                    tokens.append(found[2])
        return count, " ".join(ids), " ".join(tokens)

    def encode(self, text: str | None) -> list[int]:
        return [int(i) for i in self.encode_decoded(text)[1].split()]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by spaces, special tokens included."""
        return " ".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker, so that its memory of chunks serves all its tasks."""
    return Encoder(definition)


def encode_documents(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int), the encoding of every whole text; null is the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        own = encoder(shared.value)
        return pd.Series([np.array(own.encode_decoded(t)[1].split(), dtype=np.int32) for t in texts], dtype=object)

    return docs.withColumn("ids", encoded(F.col(text)))


def decode_documents(encoded: DataFrame, tokenizer_json: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        own = encoder(shared.value)
        return pd.Series([None if a is None else own.decode(list(a)) for a in arrays], dtype=object)

    return encoded.withColumn("decoded", decoded(F.col(ids)))


def encoding_digests(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of its decoded text.

    One row per input row; null and empty texts have no tokens and the digest
    of the empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own = encoder(shared.value)
        rows = []
        for t in texts:
            count, ids, tokens = own.encode_decoded(t)
            rows.append((count, sha256_text(ids), sha256_text(tokens)))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), digests(F.col(text)).alias("d")).select("doc_id", "d.*")
