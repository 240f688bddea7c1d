"""Rearrange documents so that a model learns to fill in a missing middle part.

A document is cut in two places and written as prefix, suffix, middle or as
suffix, prefix, middle, each part behind a marker.  Texts are cut as UTF-8
bytes.  A sparse index of the multibyte characters turns byte positions into
code points and back, so plain ASCII costs no more than a subtraction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import column

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Space and the control characters 9 to 13.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class MultibyteIndex:
    """Where a UTF-8 text's characters of several bytes stand, and their bytes beyond the first."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        #: Excess bytes before each such character, and in all.
        self.excess = np.append(0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0)))
        self.at_point = self.at_byte - self.excess[:-1]

    def code_points(self, byte: int) -> int:
        """Code points before a byte position that starts a character or ends the text."""
        return int(byte - self.excess[np.searchsorted(self.at_byte, byte)])

    def bytes(self, point: int) -> int:
        """Bytes before a code point's position."""
        return int(point + self.excess[np.searchsorted(self.at_point, point)])


@dataclass(frozen=True)
class Plan:
    """How often documents are rearranged, and where they may be cut."""

    rate: int = 50
    suffix_first: int = 80
    unit: str = "word"
    markers: tuple[str, str, str] = MARKERS


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions where a word, taken with the white space before it, ends; white space at the end is one more."""
    space = IS_SPACE[data]
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(data)) if len(data) else np.zeros(0, np.int64)


def rearrange(text: bytes, draws: tuple[int, int, int, int], plan: Plan) -> tuple:
    """Units, form, code points of prefix and middle (null if left plain), and the new text."""
    data = np.frombuffer(text, np.uint8)
    index = None
    if plan.unit == "word":
        ends = unit_ends(data)
        n = len(ends)
    else:
        index = MultibyteIndex(data)
        n = index.code_points(len(data))
    markers = [m.encode() for m in plan.markers]
    if not n or draws[2] % 100 >= plan.rate or any(m in text for m in markers):
        return n, "plain", None, None, text
    cuts = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    if plan.unit == "word":
        index = MultibyteIndex(data)
        a, b = (int(ends[c - 1]) if c else 0 for c in cuts)
        points = index.code_points(a), index.code_points(b)
    else:
        a, b = map(index.bytes, cuts)
        points = cuts
    prefix, suffix = markers[0] + text[:a], markers[1] + text[b:]
    form, parts = ("spm", (suffix, prefix)) if draws[3] % 100 < plan.suffix_first else ("psm", (prefix, suffix))
    return n, form, points[0], points[1] - points[0], b"".join((*parts, markers[2], text[a:b]))


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the document's key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, plan: Plan = Plan(), seed: int = 42, doc_id: str = "doc_id", text: str = "text",
                   into: str = "fim") -> DataFrame:
    """Add the struct column ``into`` to every document, replacing a column of that name.

    Its fields: ``n`` (units that the text can be cut after), ``form`` (``psm``,
    ``spm``, or ``plain`` for a text left as it is), ``prefix_chars`` and
    ``middle_chars`` (code points; null if plain) and ``text``, the new text.
    ``plan.rate`` per cent of the documents are rearranged, and of these
    ``plan.suffix_first`` per cent with the suffix first.  The draw depends on
    ``doc_id`` and ``seed``, so reruns agree, rows with one ``doc_id`` share
    their draw, and rows without one draw alike.  Null and empty texts, and
    those that hold a marker, stay plain; a null text comes out empty.
    """
    kind = "n long, form string, prefix_chars long, middle_chars long, text binary"

    @F.pandas_udf(kind)
    def rearranged(texts: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = [rearrange(bytes(t), h, plan) for t, *h in zip(texts, a, b, c, d)]
        table = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "text"])
        return table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    whole = F.coalesce(column(docs, text).cast("binary"), F.lit(b""))
    made = docs.withColumn(into, rearranged(whole, *draws(column(docs, doc_id), seed)))
    return made.withColumn(into, column(made, into).withField("text", column(made, into)["text"].cast("string")))


def restored(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The document that a rearranged text was made from."""
    p, s, m = map(F.lit, markers)

    def between(start: Column, end: Column) -> Column:
        return F.split_part(F.split_part(text, end, F.lit(1)), start, F.lit(2))

    middle = F.split_part(text, m, F.lit(2))
    return (F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
            .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
            .otherwise(text))


def fill_in_middle_digests(docs: DataFrame) -> DataFrame:
    """Per document: how it was cut, and SHA-256 of the new text and of the text restored from it."""
    made = fill_in_middle(docs.select("doc_id", "text"))
    return made.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(F.col("fim.text"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("fim.text"), F.col("fim.form")), 256).alias("restored_sha256"))
