"""License notices in texts, exact and with small errors.

A notice of n letters may have a few edits.  Cut into one piece more than that,
at least one piece must stand in the text unchanged, so exact search for the
pieces finds every place worth a look; there a bounded-error match verifies the
whole notice and gives its span and number of edits.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import utf8

#: Bytes that separate words become spaces and capitals small; digits, letters and all beyond ASCII stay.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

#: Phrases that name a license wherever they stand, with its label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Short notices, as their words read.  The phrases among them must be whole words.
NOTICES = (
    *PHRASES,
    ("licensed under the gnu general public license version", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("licensed under the apache license version 2 0", "apache"),
    ("licensed under cc by", "cc-by"),
    ("creative commons attribution", "cc-by"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("mozilla public license version", "mpl"),
    ("gnu affero general public license", "agpl"),
    ("eclipse public license version", "epl"),
    ("boost software license version", "bsl"),
    ("european union public licence", "eupl"),
    ("common development and distribution license", "cddl"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("this software is provided as is without any express or implied warranty", "zlib"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("to the extent possible under law the author has waived all copyright", "cc0"),
    ("all rights reserved", "proprietary"),
)
#: One edit is allowed for so many letters of a notice.
LETTERS_PER_EDIT = 10


class Notice(NamedTuple):
    text: str
    label: str
    edits: int
    pieces: tuple[tuple[int, bytes], ...]
    whole: bool
    pattern: regex.Pattern


class Match(NamedTuple):
    label: str
    start: int
    end: int
    edits: int
    length: int


@lru_cache(maxsize=8)
def prepared(notices: tuple[tuple[str, str], ...]) -> tuple[Notice, ...]:
    out = []
    for text, label in notices:
        edits = len(text) // LETTERS_PER_EDIT
        cuts = [round(i * len(text) / (edits + 1)) for i in range(edits + 2)]
        pieces = tuple((a, text[a:b].encode()) for a, b in zip(cuts, cuts[1:]))
        fuzzy = f"(?:{regex.escape(text)}){{e<={edits}}}"
        whole = (text, label) in PHRASES
        out.append(Notice(text, label, edits, pieces, whole, regex.compile(
            f"(?b)(?<= )(?=[^ ]){fuzzy}(?<=[^ ])(?= )" if whole else f"(?b){fuzzy}")))
    return tuple(out)


def places(words: bytes, phrase: bytes) -> list[int]:
    """Byte offsets at which the phrase's words stand in ``words`` (single spaces, one at each end)."""
    found, needle = [], b" " + phrase + b" "
    at = words.find(needle)
    while at >= 0:
        found.append(at)
        at = words.find(needle, at + 1)
    return found


def fuzzy_notices(words: bytes, notices: tuple[Notice, ...]) -> list[Match]:
    """Notices within their allowed edits; offsets are bytes of ``words``."""
    found: dict[tuple[str, int, int], Match] = {}
    for notice in notices:
        done = -1
        # Texts that repeat a phrase show the same surroundings again and again.
        verified: dict[bytes, regex.Match | None] = {}
        starts = set()
        for offset, piece in notice.pieces:
            at = words.find(piece)
            while at >= 0:
                starts.add(at - offset)
                at = words.find(piece, at + 1)
        for start in sorted(starts):
            if start < done:
                continue
            # Whole words show by the spaces around them.
            margin = notice.edits + notice.whole
            low = max(0, start - margin)
            window = words[low:start + len(notice.text) + margin]
            if window not in verified:
                # Bytes stand for themselves here, so that offsets agree.
                verified[window] = notice.pattern.search(window.decode("latin-1"))
            if m := verified[window]:
                match = Match(notice.label, low + m.start(), low + m.end(), sum(m.fuzzy_counts), len(notice.text))
                found[(match.label, match.start, match.end)] = match
                done = match.end
    # A phrase within a longer notice of the same license is a part of it.
    kept, ends = [], {}
    for m in sorted(found.values(), key=lambda m: (m.start, -m.end, m.label)):
        if m.end > ends.get(m.label, -1):
            kept.append(m)
            ends[m.label] = m.end
    return sorted(kept, key=lambda m: (m.start, m.end, m.label))


def scan(text: str | None, phrases=PHRASES, notices=NOTICES) -> tuple[int, list[tuple[str, int]], list[Match]]:
    """Number of words, phrases as (label, first word) and notices whose spans count words, end exclusive."""
    split = utf8(text).translate(TO_WORDS).split()
    words = b" " + b" ".join(split) + b" "
    found = [(label, at) for phrase, label in phrases for at in places(words, phrase.encode())]
    fuzzy = fuzzy_notices(words, prepared(notices))
    if not found and not fuzzy:
        return len(split), [], []
    # A word's number is the number of spaces before it.
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)

    def number(at: int) -> int:
        return int(np.searchsorted(spaces, at))

    return (len(split), [(label, number(at)) for label, at in found],
            [m._replace(start=number(m.start + 1) - 1, end=number(m.end)) for m in fuzzy])


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row per notice found: ``doc_id``, ``label``, ``first_word``, ``end_word``, ``edits``."""

    @F.pandas_udf("array<struct<label string, first_word long, end_word long, edits long>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"label": m.label, "first_word": m.start, "end_word": m.end, "edits": m.edits}
                           for m in scan(t, (), notices)[2]] for t in texts], dtype=object)

    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(find(F.col(text))).alias("m")).select("doc_id", "m.*")


def license_labels(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, where license phrases stand, the labels, and how sure the best one is.

    ``base_labels`` come from exact phrases, ``labels`` also from notices with
    small errors.  ``score`` is 1 for an exact phrase or notice, less by the
    share of edited letters, and 0 without any.  Null and empty texts have no
    words and no labels.
    """

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, "
                  "base_labels string, labels string, score double")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            n, exact, fuzzy = scan(t)
            at = [start for _, start in exact]
            base = {label for label, _ in exact}
            score = 1.0 if exact else max((1 - m.edits / m.length for m in fuzzy), default=0.0)
            rows.append((n, len(exact), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                         ",".join(sorted(base | {m.label for m in fuzzy})), score))
        out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(doc_id).alias("doc_id"), find(F.col(text)).alias("f")).select("doc_id", "f.*")
