"""Packing, fill-in-the-middle and whitening against plain computations on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from vitalstar.llm import bpe, fill_in_middle, packing, whitening
from vitalstar.llm.chunk_tokens import ChunkTokens
from vitalstar.llm.integer_spectrum import (
    combine, eigenvectors, largest_roots, polynomials_modulo, primes_below, primes_needed, roots_above,
)


@pytest.fixture(scope="module")
def definition(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def long_texts():
    """Invented texts of up to 9,000 words, so that some fill several sequences."""
    rng = random.Random(8)
    return [" ".join(rng.choice(("sun", "Regen,", "3.5", "île", "don't", "x" * rng.randrange(1, 9))) for _ in range(n))
            for n in (1, 5, 2046, 2047, 2048, 9000, 4095, 700, 650, 900, 30, 30, 1500)]


def test_many_texts_encode_like_the_library(definition, odd_texts):
    rng = random.Random(2)
    letters = ["a", "É", "ß", "Σ", "ς", "İ", "'s", "<|endoftext|>", "\x1c", "\x85", "　", " ", "\n", "7", "#", "é", "漢", "🙂"]
    texts = odd_texts + ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(3000)]
    own, library = ChunkTokens(definition), Tokenizer.from_str(definition)
    for part in (texts[:100], texts[100:], texts):
        want = library.encode_batch([t or "" for t in part], add_special_tokens=False)
        assert [ids.tolist() for ids in own.encode_all(part)] == [e.ids for e in want]


def test_differencing_balances_windows():
    assert sorted(np.bincount(packing.difference(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]
    rng = random.Random(1)
    for windows in (1, 2, 7, 40):
        sizes = np.array([rng.randrange(1, 300) for _ in range(windows * 12)])
        sums = np.bincount(packing.difference(sizes, windows), sizes, minlength=windows)
        assert sums.max() - sums.min() <= 12
    # Three items over half a window need a window each.
    assert len(packing.balanced(np.array([60, 60, 60]), 2, 100)[1]) == 3


def test_packed_pieces_hold_every_token_once(spark, make_docs, definition, odd_texts):
    texts = odd_texts + long_texts()
    docs = make_docs(texts).selectExpr("*", "1 AS start", "'x' AS ids", "2 AS `sequence_id`").repartition(3)
    rows = packing.packing_digests(docs, definition).collect()
    library = Tokenizer.from_str(definition)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r["doc_id"]]
        part = np.array(own[r["start"]:r["start"] + r["length"]], "<u4")
        assert len(part) == r["length"] > 0 and r["doc_tokens"] == len(own) and r["ids_crc32"] == zlib.crc32(part.tobytes())
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(pieces) == list(range(len(texts)))
    for d, own in pieces.items():
        assert len(own) == 1 or len(ids[d]) > 2048
    for spans, size in [(s, len(ids[d])) for d, s in pieces.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == size if size else end <= 2048
    assert len(sequences) <= sum(map(len, ids)) // 2048 + 2 * 3


def test_packing_wastes_little_and_takes_odd_tables(spark, make_docs, definition):
    rng = random.Random(4)
    packer = packing.Packer(2048, 100_000)
    lengths = [min(40_000, int(rng.lognormvariate(6.5, 1))) + 1 for _ in range(4000)]
    pieces = [p for i, n in enumerate(lengths) for p in packer.add(i, n)] + packer.pack(last=True)
    assert sum(p[2] for p in pieces) == sum(lengths)
    assert packer.sequences * 2048 < 1.01 * sum(lengths)
    assert packing.pack_documents(make_docs([]), definition).count() == 0
    twice = make_docs(["one two"]).unionAll(make_docs(["three"])).unionAll(make_docs([None]).selectExpr("null", "text", "lang", "source", "n_chars"))
    got = packing.pack_documents(twice, definition).collect()
    assert sorted((r["doc_id"] is None, r["length"]) for r in got) == [(False, 2), (False, 3), (True, 1)]


def plainly_rearranged(doc_id, text):
    """The rearranged text by code points, with the pattern for units spelt out."""
    text = text or ""
    units = regex.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest, n = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest(), len(units)
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_computation(spark, make_docs, odd_texts):
    extra = ["<P", "M> <", "a<S>b", "🙂 é x  ", "  漢字 漢 ", "\t", "ends with space "] * 12
    texts = odd_texts + extra + long_texts()
    docs = make_docs(texts).selectExpr("*", "1 AS fim", "2 AS n", "'z' AS form")
    made = fill_in_middle.fill_in_middle(docs)
    assert made.columns == docs.columns
    rows = made.select("doc_id", "fim.*", fill_in_middle.restored(made["fim"]["text"], made["fim"]["form"]).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == plainly_rearranged(r["doc_id"], texts[r["doc_id"]])
        assert r["back"] == (texts[r["doc_id"]] or "")
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle_digests(make_docs([])).count() == 0


def test_texts_cut_between_characters_come_back(spark, make_docs, odd_texts):
    texts = odd_texts + ["漢", "é🙂", "a🙂b漢c"] * 9
    plan = fill_in_middle.Plan(rate=100, suffix_first=50, unit="character", markers=("[pre]", "[suf]", "[mid]"))
    made = fill_in_middle.fill_in_middle(make_docs(texts), plan, seed=7)
    back = fill_in_middle.restored(made["fim"]["text"], made["fim"]["form"], plan.markers)
    for r in made.select("doc_id", "fim.*", back.alias("back")).collect():
        text = texts[r["doc_id"]] or ""
        assert r["back"] == text and r["n"] == len(text) and (r["form"] == "plain") == (not text)
        if text:
            middle = r["text"].split("[mid]")[1]
            assert len(middle) == r["middle_chars"] and text[r["prefix_chars"]:].startswith(middle)


def spectrum(matrix, count=8):
    primes = primes_needed(matrix)
    polynomial = combine(polynomials_modulo(matrix, primes), primes)
    roots = largest_roots(polynomial, count)
    return polynomial, roots, eigenvectors(matrix, roots)


def test_spectrum_of_whole_number_matrices():
    assert [p for _, p in zip(range(3), primes_below(1 << 31))] == [2147483647, 2147483629, 2147483587]
    # Repeated and zero eigenvalues, seen through a change of axes by whole numbers.
    turn = np.array([[1, 1, 0, 0], [1, -1, 0, 0], [0, 0, 3, 4], [0, 0, 4, -3]], object)
    matrix = turn @ np.diag([25, 25, 2, 0]).astype(object) @ turn.T
    polynomial, roots, axes = spectrum(matrix)
    assert polynomial == [1, -150, 7500, -125000, 0]
    assert np.allclose([float(r) for r in roots], [50, 50, 50], rtol=1e-15)
    assert [roots_above(polynomial, p) for p in (0, 49, 50)] == [3, 3, 0]
    assert np.allclose(axes @ axes.T, np.eye(3), atol=1e-15)
    assert np.allclose(axes @ matrix.astype(float), 50 * axes, atol=1e-12)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 40])
def test_spectrum_equals_a_numeric_solver(size):
    rng = np.random.default_rng(size)
    data = rng.integers(-900, 900, (3 * size, size)).astype(object)
    matrix = data.T @ data
    _, roots, axes = spectrum(matrix)
    values, vectors = np.linalg.eigh(matrix.astype(float))
    top = slice(None, -len(roots) - 1, -1)
    assert len(roots) == min(8, size)
    assert np.allclose([float(r) for r in roots], values[top], rtol=1e-12)
    assert np.allclose(np.abs((axes * vectors.T[top]).sum(axis=1)), 1, atol=1e-9)


def test_whitened_components_equal_a_plain_computation(spark):
    rng = np.random.default_rng(6)
    good = (rng.normal(size=(400, 12)) * np.linspace(0.02, 0.4, 12)).tolist()
    odd = [None, [None] * 12, [math.nan] + [0.0] * 11, [math.inf] * 12, [0.1] * 5, [], [1e30] * 12]
    vectors = good[:200] + odd + good[200:] + good[:3]
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int, white string").repartition(5)
    got = whitening.whitened_components(table).collect()
    kept = [i for i, v in enumerate(vectors) if v not in odd]
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in vectors[i]] for i in kept], object)
    n, sums = len(x), x.sum(axis=0)
    centred = (x - sums / n).astype(float)
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    deviation = dict(zip(kept, ((n * x - sums) ** 2).sum(axis=1)))
    assert len(got) == 8 * n and {r["vec_id"] for r in got} == set(kept)
    by_component = defaultdict(dict)
    for r in got:
        assert r["n"] == n and r["deviation"] == deviation[r["vec_id"]] and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[-r["component"]] / np.trace(covariance), rel=1e-9)
        by_component[r["component"]][r["vec_id"]] = r["whitened"]
    for k, own in by_component.items():
        want = centred @ axes[:, -k] / math.sqrt(values[-k])
        have = np.array([own[i] for i in kept])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-7


def test_sums_of_large_entries_stay_exact():
    rng = random.Random(3)
    rows = [[rng.randrange(-1 << 62, 1 << 62), rng.randrange(-9, 9), 0] for _ in range(50)]
    want = [[sum(r[i] * r[j] for r in rows) for j in range(3)] for i in range(3)]
    assert whitening.products(np.array(rows, np.int64)).tolist() == want
    for value in (0, -1, 1 << 130, -(1 << 130) - 5):
        assert sum(p << 60 * k for k, p in enumerate(whitening._sum_parts(value))) == value


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]], [[0.5, 0.25]] * 4, [[]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    result = whitening.whitened_components(table)
    assert result.count() == 0
    assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_short_pieces_merge_as_long_ones_do():
    random.seed(7)
    for _ in range(300):
        parts = ["".join(random.choices("abc", k=random.randint(1, 3))) for _ in range(40)]
        pairs = list(dict.fromkeys((a, b) for a in parts for b in parts))
        ranks = {pair: i for i, pair in enumerate(random.sample(pairs, len(pairs) // 2))}
        symbols = random.choices("abc", k=random.randint(0, 30))
        assert bpe.merge_short(symbols, ranks) == bpe.merge(symbols, ranks)
