"""Personal data in texts, and the terms around it that would still reveal it.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Masking
those alone may not be enough: a rare name that always comes with one number
gives it away, wherever it stands.  How strongly a term reveals a protected value is measured from
the corpus, as the share of the value's information content that the term
carries: pointwise mutual information over self-information.  Terms above a
threshold are generalised, those close to certainty are removed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import Span, join_spans, ordered_spans, sha256_text, staged, unused_name, utf8

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that co-occurrence adds.
TERM = "term"

# An address is found by its @, as searching from every letter before it would be slow on long runs.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
#: Words that may reveal something.
WORDS = re.compile(r"[^\W\d_]+")
#: Bits in the table of hashes that rules out most words before a join with terms, and in one of Spark's bitmaps.
SIEVE, BLOCK = 1 << 25, 1 << 15
#: Distinct words a task remembers while it counts.
REMEMBERED = 500_000

PLACEHOLDERS = {"email": "[email]", "ip": "[address]", "card": "[card]", "phone": "[phone]"}


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = ord(digit) - 48
        if i % 2:
            value = value * 2 - 9 * (value > 4)
        total += value
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        found = DOMAIN.match(text, at)
        if found:
            before = text[end:at]
            length = len(before) - len(before.rstrip(LOCAL))
            if length:
                yield "email", at - length, found.end()
                end = found.end()
                at = text.find("@", end)
                continue
        end = at + 1
        at = text.find("@", end)


def personal_spans(text: str | None) -> list[Span]:
    """All pattern matches of one text, each kind leftmost and non-overlapping, by start and kind."""
    if not text:
        return []
    spans = list(emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return ordered_spans(spans, KINDS)


def free_words(text: str, spans: list[Span]) -> Iterator[re.Match[str]]:
    """The words of the text that lie in no span."""
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return (m for m in WORDS.finditer(text) if not spans or covered.find(1, *m.span()) < 0)


def found_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``row``, ``doc_id``, its pattern ``spans``, their distinct ``values``, and the ``words`` with them.

    Words come with ``places``, how often they stand in the document.
    """

    @F.pandas_udf("spans array<struct<kind string, start long, end long>>, values array<long>, "
                  "words array<struct<term string, places long>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = personal_spans(t)
            values = {xxhash.xxh3_64_intdigest(utf8(f"{kind} {t[a:b].lower()}")) - (1 << 63) for kind, a, b in spans}
            words = Counter(m[0].lower() for m in free_words(t, spans)) if spans else {}
            rows.append(([dict(zip(("kind", "start", "end"), s)) for s in spans], list(values),
                         [{"term": term, "places": n} for term, n in words.items()]))
        return pd.DataFrame(rows, columns=["spans", "values", "words"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       find(F.col(text)).alias("f")).select("row", "doc_id", "f.*")


class Sieve:
    """A bitmap of hashed terms, of one size however many they are; what passes by chance finds no partner in a join."""

    def __init__(self, terms: DataFrame):
        bit = F.pmod(F.xxhash64("term"), F.lit(SIEVE))
        blocks = terms.groupBy((bit / BLOCK).cast("int").alias("block")).agg(
            F.bitmap_construct_agg(bit % BLOCK).alias("bits")).collect()
        bits = bytearray(SIEVE // 8)
        for block, own in blocks:
            bits[block * BLOCK // 8:(block + 1) * BLOCK // 8] = own
        self.bits = terms.sparkSession.sparkContext.broadcast(bytes(bits))

    def passes(self, word: str) -> bool:
        at = xxhash.xxh64_intdigest(utf8(word), 42) % SIEVE
        return bool(self.bits.value[at >> 3] >> (at & 7) & 1)


def documents_with(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """``with_term``, the number of documents that hold a ``term``; other words may be among them."""
    sieve = Sieve(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        passed: dict[str, bool] = {}

        def summed() -> pd.DataFrame:
            return pd.DataFrame({"term": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})

        for batch in batches:
            for t in batch["text"]:
                for word in {word.lower() for word in set(WORDS.findall(t or ""))}:
                    if word not in passed:
                        passed[word] = sieve.passes(word)
                    if passed[word]:
                        counts[word] += 1
            if len(passed) > REMEMBERED:
                yield summed()
                counts.clear()
                passed.clear()
        yield summed()

    return docs.select(F.col(text).alias("text")).mapInPandas(count, "term string, n long").groupBy("term").agg(
        F.sum("n").alias("with_term"))


def revealing_terms(found: DataFrame, docs: DataFrame, min_disclosure: float = 0.5,
                    min_certainty: float = 0.5, text: str = "text") -> DataFrame:
    """(``value``, ``term``, ``disclosure``) for terms that reveal a protected value.

    ``disclosure`` is PMI(value, term) / information(value), at most 1, which a
    term reaches that never occurs without the value.  Both count as seen
    together anywhere in one document.  Most values stand in one document, where
    each of its rare words would reach 1 by chance.  So a term must also be
    certain: the share of its documents that hold the value, times n / (n + 2)
    for the n places where it stands with the value, has to reach
    ``min_certainty``.  By default, a term that stands nowhere else needs two.

    ``value`` stands for all values that the same documents hold, as their
    figures are the same; so a list of addresses costs no more than one.
    """
    held = found.select("row", F.explode("values").alias("value"))
    mark = F.xxhash64("row")
    same = held.groupBy("value").agg(
        F.count("*").alias("with_value"), F.bit_xor(mark).alias("x"), F.bit_xor(F.xxhash64(mark)).alias("y"))
    owners = held.join(same.select("value", "with_value", F.xxhash64("with_value", "x", "y").alias("held_by")), "value") \
        .groupBy("row").agg(F.collect_set(F.struct(F.col("held_by").alias("value"), "with_value")).alias("own"))
    share = F.lit(2 * min_certainty / (1 - min_certainty))
    pairs = staged(
        found.filter(F.size("words") > 0).select("row", "words").join(owners, "row")
        .select("own", F.explode("words").alias("w")).select("w.*", F.explode("own").alias("o"))
        .groupBy("o.value", "o.with_value", "term").agg(F.count("*").alias("together"), F.sum("places").alias("places"))
        .filter(F.col("places") >= share), "term-pairs")
    total = F.lit(float(found.count()))
    certainty = F.col("together") / F.col("with_term") * F.col("places") / (F.col("places") + 2)
    information = F.log2(total / F.col("with_value"))
    shared = F.log2(total * F.col("together") / (F.col("with_value") * F.col("with_term")))
    return pairs.join(documents_with(docs, pairs, text), "term").filter(
        (information > 0) & (certainty >= min_certainty)).select(
        "value", "term", (shared / information).alias("disclosure")).filter(F.col("disclosure") >= min_disclosure)


def term_places(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place of the ``terms`` in the texts, per document: ``term_doc`` and ``terms`` (start, end, disclosure)."""
    sieve = Sieve(terms)

    @F.pandas_udf("array<struct<term string, places array<struct<start long, end long>>>>")
    def candidates(texts: pd.Series) -> pd.Series:
        passed, rows = {}, []
        for t in texts:
            words, places = set(WORDS.findall(t or "")), {}
            for word in words:
                if word not in passed:
                    passed[word] = sieve.passes(word.lower())
            if any(map(passed.get, words)):
                for m in free_words(t, personal_spans(t)):
                    if passed[m[0]]:
                        places.setdefault(m[0].lower(), []).append({"start": m.start(), "end": m.end()})
            rows.append([{"term": term, "places": own} for term, own in places.items()])
        return pd.Series(rows, dtype=object)

    return docs.select(F.col(doc_id).alias("term_doc"), F.explode(candidates(F.col(text))).alias("c")) \
        .select("term_doc", "c.*").join(terms, "term") \
        .select("term_doc", F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.col("disclosure"))).alias("p")) \
        .groupBy("term_doc").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("p")))).alias("terms"))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  min_disclosure: float = 0.5, min_certainty: float = 0.5) -> DataFrame:
    """Per document: ``doc_id``, pattern ``spans`` and ``terms`` (start, end, disclosure) that reveal protected values.

    A term that reveals a value of any document is marked wherever it stands.
    One row per input row.  Null and empty texts have neither.  Rows that share
    an id share their terms; rows with a null id have none.
    """
    found = staged(found_personal_data(docs, doc_id, text), "personal-data")
    revealing = staged(revealing_terms(found, docs, min_disclosure, min_certainty, text)
                       .groupBy("term").agg(F.max("disclosure").alias("disclosure")), "revealing-terms")
    terms = term_places(docs, revealing, doc_id, text)
    return found.join(terms, F.col("doc_id") == F.col("term_doc"), "left").select("doc_id", "spans", "terms")


def sanitised_text(text: str | None, spans: list[Span], terms: list[tuple[int, int, float]], remove_at: float) -> str | None:
    """The text with values replaced by their kind, revealing terms generalised or, from ``remove_at`` on, removed."""
    if text is None:
        return None
    cuts = [(start, end, PLACEHOLDERS[kind]) for kind, start, end in spans]
    cuts += [(start, end, "" if d >= remove_at else "[name]" if text[start].isupper() else "[word]") for start, end, d in terms]
    out, at = [], 0
    for start, end, put in sorted(cuts):
        if start < at:
            # Overlapping values leave as one.
            at = max(at, end)
            continue
        out += [text[at:start], put]
        at = end
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame, remove_at: float = 0.95, text: str = "text", **options) -> DataFrame:
    """``docs`` with sanitised texts; ids must be distinct."""
    ident, own_spans, own_terms = (unused_name(docs, name) for name in ("marked_id", "marked_spans", "marked_terms"))
    marked = staged(personal_data(docs, text=text, **options), "personal-spans").withColumnsRenamed(
        {"doc_id": ident, "spans": own_spans, "terms": own_terms})

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([sanitised_text(
            t, [] if s is None else [(x["kind"], x["start"], x["end"]) for x in s],
            [] if e is None else [(x["start"], x["end"], x["disclosure"]) for x in e], remove_at,
        ) for t, s, e in zip(texts, spans, terms)], dtype=object)

    return docs.join(marked, F.col("doc_id") == F.col(ident), "left").withColumn(
        text, clean(F.col(text), own_spans, own_terms)).select(*[F.col(f"`{c}`") for c in docs.columns])


def personal_data_digests(docs: DataFrame, **options) -> DataFrame:
    """Per document: matches by kind, a digest of the pattern spans, and all spans as text."""

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def digest(spans: pd.Series, terms: pd.Series) -> pd.DataFrame:
        rows = []
        for own, extra in zip(spans, terms):
            base = [(s["kind"], s["start"], s["end"]) for s in own]
            added = [] if extra is None else [(TERM, t["start"], t["end"]) for t in extra]
            counts = Counter(kind for kind, _, _ in base)
            rows.append((*[counts[k] for k in KINDS], sha256_text(join_spans(base)),
                         join_spans(ordered_spans(base + added, KINDS))))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return personal_data(docs, **options).select("doc_id", digest("spans", "terms").alias("d")).select("doc_id", "d.*")
