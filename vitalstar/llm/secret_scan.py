"""Credentials in texts, also where they hide under layers of encoding.

A worklist starts with the text itself.  Each layer is searched for secrets and
for encoded stretches: percent-encoding, Unicode escapes, base64 and, within
base64, compressed data.  What a stretch decodes to becomes a layer of its own,
until nothing is left to decode; a layer that repeats one it lies in is a cycle
and is not taken up again.  The newest layer is done with before the next is
decoded, so large data is never held whole.  Secrets of a decoded layer are
reported where their encoded form stands in the text.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import Span, join_spans, ordered_spans, sha256_text, utf8

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
#: Parts that every assignment has one of, in lower case; texts without them are not searched.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

TOKEN = re.compile(r"\S+")
#: An encoded percent sign may itself be encoded, any number of times; all of that is undone at once.
PERCENT_UNIT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
PERCENT_CODE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
ESCAPED_UNIT = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: May be wrapped at any width: single line breaks do not end it.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
LINE = re.compile(r"[^\r\n]+")
SLASH = re.compile("/(?=.)")
#: How gzip and zlib data begin in base64.
COMPRESSED = ("H4sI", "eAE", "eF4", "eJw", "eNo")
URL_SAFE = str.maketrans("-_", "+/")
#: Compressed data is read in blocks of this size, each scanned with the end of the last one: so many
#: characters, or more where an unbroken stretch, which may be encoded, runs over the edge.
BLOCK = 1 << 24
OVERLAP = 4096
BREAKS = (" ", "\t", "\n\n", "\n\r\n")
#: Letters of base64 that show whether compressed data really begins there.
OPENING = 256

#: Where characters [start, end) of a layer stand in the original text.
Place = Callable[[int, int], tuple[int, int]]


def plain_secrets(text: str) -> list[Span]:
    """Secrets that stand in the text as they are, each kind leftmost and non-overlapping."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return ordered_spans(spans, KINDS)


def _unescape(text: str, at: int, units: re.Pattern[str], decode: Callable[[str], str]) -> tuple[str, list[int]]:
    """The decoded stretch and, for each of its characters and its end, the offset in the layer."""
    out, offsets, end = [], [], 0
    for m in units.finditer(text):
        out.append(text[end:m.start()])
        offsets += range(at + end, at + m.start())
        value = decode(m[0])
        out.append(value)
        # Characters of one encoded run share its length evenly.
        offsets += [at + m.start() + i * len(m[0]) // max(1, len(value)) for i in range(len(value))]
        end = m.end()
    out.append(text[end:])
    offsets += range(at + end, at + len(text) + 1)
    return "".join(out), offsets


def _percent(run: str) -> str:
    return bytes.fromhex("".join(PERCENT_CODE.findall(run))).decode("utf-8", "replace")


def _escape(run: str) -> str:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def _as_text(data: bytes) -> tuple[str, int]:
    """The data as text, whatever it is, and its bytes per character: two where every other byte is zero."""
    for low in (0, 1):
        if 2 * data[1 - low::2].count(0) > len(data) // 2:
            return data[low::2].decode("latin-1"), 2
    return data.decode("latin-1"), 1


def _inflated(data: bytes) -> Iterator[tuple[str, Callable[[int], int]]]:
    """Blocks of text from zlib or gzip data; nothing if broken from the start.

    With each comes a function that tells how many bytes it took to reach a
    character, block by block: what a block repeats of the last one counts there.
    """
    reader, tail, size, before = zlib.decompressobj(47), "", len(data), 0
    text = codecs.getincrementaldecoder("utf-8")("replace")
    try:
        while data and not reader.eof:
            block = tail + text.decode(reader.decompress(data, BLOCK))
            data = reader.unconsumed_tail
            used = max(1, size - len(data) - len(reader.unused_data))
            yield block, lambda end, carried=len(tail), old=before, new=used: old if end <= carried else new
            before = used
            tail = block[min(len(block) - OVERLAP, max(map(block.rfind, BREAKS)) + 1):] if len(block) > OVERLAP else block
    except zlib.error:
        return


def _opens(letters: str) -> bool:
    """Whether the base64 letters begin like compressed data and go on like it."""
    if not letters.startswith(COMPRESSED):
        return False
    head = letters[:OPENING]
    try:
        zlib.decompressobj(47).decompress(base64.b64decode(head[:len(head) // 4 * 4]), 1 << 16)
    except zlib.error:
        return False
    return True


def decoded_layers(text: str) -> Iterator[tuple[str, str, Place]]:
    """(encoding, decoded text, place in ``text``) for each encoded stretch of one layer."""
    for name, units, decode in (("url", PERCENT_UNIT, _percent), ("unicode", ESCAPED_UNIT, _escape)):
        if units.search(text):
            for m in TOKEN.finditer(text):
                if units.search(m[0]):
                    value, offsets = _unescape(m[0], m.start(), units, decode)
                    yield name, value, lambda a, b, o=offsets: (o[a], o[b])
    for m in BASE64.finditer(text):
        yield from _base64_layers(text, *m.span())


def _base64_layers(text: str, start: int, end: int) -> Iterator[tuple[str, str, Place]]:
    """What a run of base64 lines holds; its data may begin with any of the lines or, as in addresses, after a slash."""
    lines = [m.span() for m in LINE.finditer(text, start, end)]
    joined = "".join([text[a:b] for a, b in lines]).rstrip("=").translate(URL_SAFE)
    firsts = [0, *accumulate(b - a for a, b in lines[:-1])]
    aligned = set()
    for first in sorted({*firsts, *(m.end() for m in SLASH.finditer(joined))}):
        packed = _opens(joined[first:first + OPENING])
        # Starts a multiple of four letters apart decode alike.
        if first % 4 in aligned and not packed:
            continue
        token = joined[first:]
        token = token[:len(token) - (len(token) % 4 == 1)]
        data = base64.b64decode(token + "=" * (-len(token) % 4))

        def place(a: int, b: int, first: int = first, width: int = 1) -> tuple[int, int]:
            """The lines that hold characters [a, b) of the data."""
            low, high = first + a * width * 4 // 3, first + (b * width - 1) * 4 // 3 + 1
            return lines[bisect_right(firsts, low) - 1][0], lines[bisect_right(firsts, high) - 1][1]

        if first % 4 not in aligned:
            aligned.add(first % 4)
            # Compressed data is no text before it is inflated.
            if not packed:
                value, width = _as_text(data)
                yield "base64", value, partial(place, width=width)
        if packed:
            for block, used in _inflated(data):
                yield "base64+zip", block, lambda a, b, p=place, n=used: p(0, n(b))


def secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and spans of secrets found only after decoding, named by encodings and kind."""
    if not text:
        return [], []
    base = plain_secrets(text)
    hidden: dict[Span, None] = {}

    def opened(path: str, layer: str, place: Place, seen: frozenset[bytes]) -> tuple:
        """A layer at work: what it shows plainly, and the layers still to be decoded from it."""
        return path, place, seen, plain_secrets(layer), decoded_layers(layer)

    # Each layer comes with the marks of those it lies in; meeting one of them again is a cycle.
    work = [opened("", text, lambda a, b: (a, b), frozenset([xxhash.xxh3_128_digest(utf8(text))]))]
    while work:
        path, place, seen, known, layers = work[-1]
        encoding, value, within = next(layers, (None, "", None))
        if encoding is None:
            work.pop()
            continue
        mark = xxhash.xxh3_128_digest(utf8(value))
        if mark in seen:
            continue
        inner = opened(f"{path}{encoding}.", value, lambda x, y, w=within, p=place: p(*w(x, y)), seen | {mark})
        for kind, start, end in inner[3]:
            a, b = within(start, end)
            # What the layer shows plainly has been reported already.
            if not any(k == kind and s < b and a < e for k, s, e in known):
                hidden[(f"{path}{encoding}.{kind}", *place(a, b))] = None
        work.append(inner)
    return base, list(hidden)


def secret_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: plain secrets by kind, a digest of their spans, and all spans as text.

    One row per input row; null and empty texts have no secrets.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            base, hidden = secrets(t)
            counts = Counter(kind for kind, _, _ in base)
            rows.append((*[counts[k] for k in KINDS], sha256_text(join_spans(base)),
                         join_spans(ordered_spans(base + hidden, KINDS))))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(doc_id).alias("doc_id"), scan(F.col(text)).alias("s")).select("doc_id", "s.*")
