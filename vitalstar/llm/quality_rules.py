"""Document quality by weak supervision.

Simple rules look at a document's measures and vote good, vote bad or abstain.
Expectation-maximisation over all documents estimates how often each rule's
votes are right for good and for bad documents, without any labels.  A
document's votes, weighed by these accuracies, give the probability that it is
good, which replaces the demand that every rule must pass.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.common import staged, utf8

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(65, 91))
#: Words in a window; a window found twice marks its words as repeated.
WINDOW = 8

#: Words without any letter.
BARE = re.compile(rb"(?<!\S)[^A-Za-z\x80-\xff\s]+(?!\S)")

#: Where estimates start: the share of good documents, and how often a rule votes bad on good and on bad ones.
GOOD_SHARE, FALSE_ALARM, HIT = 0.9, 0.05, 0.5
#: What a rule is taken for before it has voted, and the number of votes that this counts for.
UNSEEN_FALSE_ALARM, UNSEEN_HIT, UNSEEN_VOTES = 0.02, 0.3, 10

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_capitals long, n_marks long, n_distinct_words long, n_stutters long, n_bare_words long")


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad above ``bad``, and abstains between (or where the measure is null)."""

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return F.when(value <= self.good, 1).when(value > self.bad, -1).otherwise(0)


#: Measures are SQL expressions over the measured columns.  Several rules see each kind of junk, so that
#: none has to be right by itself.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.15),
    Rule("bare_words", "n_bare_words / n_words", 0.1, 0.2),
    Rule("capitals", "n_capitals / word_chars", 0.1, 0.3),
    Rule("exclamation", "n_marks / n_words", 0.05, 0.3),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.05, 0.2),
    Rule("repeated_passages", "n_repeat_words / n_words", 0.05, 0.15),
    Rule("variety", "1 - n_distinct_words / least(n_words, 300)", 0.25, 0.4),
    Rule("stutter", "n_stutters / n_words", 0.03, 0.1),
    Rule("word_length", "abs(word_chars / n_words - 5.25)", 1.25, 1.75),
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def measures(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    data = utf8(text)
    words = data.split()
    lines = data.split(b"\n")
    filled = [line for line in lines if line.strip()]
    blank = len(data) - len(data.translate(None, SPACES))
    return (
        len(words), len(text or "") - blank, len(data) - len(data.translate(None, SYMBOLS)),
        len(filled) - len(set(filled)), repeated_words(words), len(lines),
        len(data) - len(data.translate(None, CAPITALS)), data.count(b"!"), len(set(words)),
        sum(map(eq, words, words[1:])), len(BARE.findall(data)),
    )


def measure(text: str) -> Column:
    """The measures of each whole text of a column, as a struct; null has no words."""

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measures(t) for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")])

    return measured(F.col(text))


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and per rule how often it votes bad on good and on bad documents."""

    good_share: float
    false_alarm: tuple[float, ...]
    hit: tuple[float, ...]

    def probability(self, votes: list[Column]) -> Column:
        """Posterior probability that a document with these votes is good."""
        odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for vote, alarm, hit in zip(votes, self.false_alarm, self.hit):
            odds += F.when(vote == 1, float(np.log((1 - alarm) / (1 - hit)))).when(
                vote == -1, float(np.log(alarm / hit))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation-maximisation on distinct vote patterns and how many documents have each.

    Abstaining says nothing either way.  The start takes every rule for equally
    good, so at first the votes are counted; then rules that others bear out
    gain weight, and one that votes bad alone can be overruled.  A rule's bad
    vote always speaks against a document: it is taken to come at least twice
    as often on bad ones, which settles which of the two groups is the good one.
    """
    n = patterns.shape[1]
    share, alarm, hit = GOOD_SHARE, np.full(n, FALSE_ALARM), np.full(n, HIT)
    good = None
    for _ in range(rounds if counts.sum() else 0):
        before = good
        odds = np.log(share / (1 - share)) + np.where(
            patterns == 1, np.log((1 - alarm) / (1 - hit)), np.where(patterns == -1, np.log(alarm / hit), 0)).sum(axis=1)
        good = 1 / (1 + np.exp(-odds))
        weight = counts * good, counts * (1 - good)
        share = np.clip(weight[0].sum() / counts.sum(), 0.05, 0.995)
        rates = []
        for w, unseen in zip(weight, (UNSEEN_FALSE_ALARM, UNSEEN_HIT)):
            bad = (w[:, None] * (patterns == -1)).sum(axis=0)
            voted = (w[:, None] * (patterns != 0)).sum(axis=0)
            rates.append((bad + unseen * UNSEEN_VOTES) / (voted + UNSEEN_VOTES))
        alarm = np.clip(rates[0], 1e-4, 0.4)
        hit = np.clip(rates[1], 2 * alarm, 0.95)
        if before is not None and np.abs(good - before).max() < 1e-6:
            break
    return VoteModel(float(share), tuple(map(float, alarm)), tuple(map(float, hit)))


def vote_model(votes: DataFrame, names: list[str]) -> VoteModel:
    """Fit on all rows of ``votes``; what reaches the driver is one row per vote pattern, 3 to the power of the rules at most."""
    rows = votes.groupBy(*names).count().collect()
    patterns = np.array([[r[n] for n in names] for r in rows], dtype=np.int8).reshape(-1, len(names))
    return fit_votes(patterns, np.array([r["count"] for r in rows], dtype=float))


@dataclass(frozen=True)
class Verdict:
    """What decides on a document: the rules, their fitted accuracies and the hard limits."""

    rules: tuple[Rule, ...] = RULES
    min_probability: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30
    model: VoteModel | None = None

    def votes(self, measured: DataFrame) -> DataFrame:
        """Add ``base_failed`` and each rule's vote.  Texts without words have no ratios; every rule abstains."""
        failed = (F.col("n_words") < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col("n_words"))
        return measured.select("*", failed.alias("base_failed"), *[
            F.when(F.col("n_words") > 0, r.vote()).otherwise(0).alias(f"vote_{r.name}") for r in self.rules])

    def fit(self, measured: DataFrame) -> "Verdict":
        """Estimate the rules' accuracies on all documents that do not fail outright.

        Those need no verdict, and their kind of fault would hide the others.
        """
        voted = self.votes(measured).filter(~F.col("base_failed"))
        return replace(self, model=vote_model(voted, [f"vote_{r.name}" for r in self.rules]))

    def apply(self, measured: DataFrame) -> DataFrame:
        """Add votes, ``probability`` and ``kept``."""
        scored = self.votes(measured).withColumn(
            "probability", self.model.probability([F.col(f"vote_{r.name}") for r in self.rules]))
        return scored.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= self.min_probability))


def quality(docs: DataFrame, verdict: Verdict = Verdict()) -> DataFrame:
    """Per document: its measures, the hard failures, the votes' posterior and the verdict.

    ``base_failed`` is set for fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words; ``kept`` needs that unset and
    a ``probability`` of at least ``min_probability``.  Null and empty texts
    have no words and fail.
    """
    found = staged(docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*"), "quality-measures")
    return verdict.fit(found).apply(found).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability", *[f"vote_{r.name}" for r in verdict.rules])


def keep_good(docs: DataFrame, verdict: Verdict = Verdict()) -> DataFrame:
    """The documents that pass; rows and columns are otherwise unchanged.

    Texts are measured a second time for the decision, where they lie, which
    costs less than moving them all to meet a table of verdicts.
    """
    fitted = verdict.fit(staged(docs.select(measure("text").alias("m")).select("m.*"), "quality-measures"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), measure("text").alias("m"))
    return fitted.apply(whole.select("document", "m.*")).filter("kept").select("document.*")
