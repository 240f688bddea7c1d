"""Small tables of made-up rows, odd ones included, for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, sources=None):
        rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: null, empty, blank, very long, repeated, and with letters beyond ASCII."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("an", "ber", "col", "dor", "élan", "ß") for b in ("ta", "mi", "ro", "İ", "σς", "")]
    prose = [" ".join(rng.choices(words, k=rng.choice((1, 2, 3, 30, 120)))) + "\n" + " ".join(rng.choices(words, k=9))
             for _ in range(40)]
    return [None, "", " \n\t ", "one", "x" * 12_000, "\n".join(prose[:5] * 200), "\x00\x1c a\x1f\x85b c",
            *prose, *prose[:6], prose[0].upper()]
