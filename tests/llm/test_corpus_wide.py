"""Operators that compare documents or vectors with each other, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from vitalstar.llm import line_dedup, ngram_scores, simhash, source_mix, vector_dedup
from vitalstar.llm.components import connected_components

SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def split_words(text):
    out = lower(text or "")
    for c in SPACE:
        out = out.replace(c, " ")
    return [w for w in out.split(" ") if w]


def groups(nodes, linked):
    """Smallest member of each node's component."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (260, 201), (300, 299)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    rows = connected_components(spark.createDataFrame(edges + [(None, 1)] + edges[:9], "a long, b long")).collect()
    want = groups({n for e in edges for n in e}, edges)
    got = {r["node"]: r["component"] for r in rows}
    assert len(rows) == len(got) and got == {n: c for n, c in want.items() if n in got}
    assert set(want) - set(got) <= {a for a, b in edges if a == b}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = split_words(text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_texts(odd_texts):
    rng = random.Random(9)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    near = []
    for _ in range(60):
        copy = base[:]
        copy[rng.randrange(300)] = f"x{rng.randrange(9999)}"
        near.append(" ".join(copy))
    return near + near[:5] + odd_texts


def test_near_duplicates_equal_brute_force(spark, make_docs, odd_texts):
    texts = near_texts(odd_texts)
    prints = [plain_fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 3]
    want = groups(range(len(texts)), pairs)
    docs = make_docs(texts)
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == dict(enumerate(prints))
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 6])
def test_fingerprint_links_lose_no_pair(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(4):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, distance + 3))))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = [(signed[i], signed[j]) for i in range(len(prints)) for j in range(i)
             if bin(prints[i] ^ prints[j]).count("1") <= distance]
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), distance).collect()
    allowed = {frozenset(p) for p in pairs}
    assert all(frozenset((r["a"], r["b"])) in allowed or distance for r in links)
    assert groups(signed, [(r["a"], r["b"]) for r in links]) == groups(signed, pairs)


def shared_line_texts(odd_texts):
    shared = ["Subscribe now!", "ALL rights  kept", "é Straße"]
    texts = [f"own line {i}\n {shared[i % 3].upper() if i % 2 and i % 3 < 2 else shared[i % 3]}\t\nlast {i % 7}\n\n"
             for i in range(45)]
    return texts + ["nine times"] * 9 + ["ten times\nten times"] * 10 + odd_texts


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_shared_lines_equal_brute_force(spark, make_docs, odd_texts, partitions):
    texts = shared_line_texts(odd_texts)
    key = lambda line: lower(line.strip(SPACE))
    holders = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    docs = make_docs(texts)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = {r["doc_id"]: r for r in line_dedup.line_dedup_digests(docs).collect()}
        cut = {r["doc_id"]: r["text"] for r in line_dedup.drop_shared_lines(docs).collect()}
        once = {r["doc_id"]: r["text"] for r in line_dedup.drop_shared_lines(docs, keep_first=True).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    seen = set()
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        first = [x for x in lines if holders[key(x)] < 10 or not key(x) or key(x) not in seen and not seen.add(key(x))]
        assert once[i] == (None if text is None else "\n".join(first))
        kept = [x for x in lines if not (key(x) and holders[key(x)] >= 10)]
        sha = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (rows[i]["n_lines"], rows[i]["n_dropped"], rows[i]["kept_sha256"]) == (len(lines), len(lines) - len(kept), sha)
        assert cut[i] == (None if text is None else "\n".join(kept))
    assert line_dedup.line_dedup_digests(make_docs([])).count() == 0


def test_one_copy_of_a_repeated_text_reaches_the_mix(spark, make_docs):
    copied = [f"{name} first line of a text\n{name} second line of it" for name in ("red", "blue")]
    docs = make_docs([copied[i % 2] for i in range(30)])
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    assert sorted(r["text"] for r in docs.collect() if r["text"]) == sorted(copied)


def test_mix_meets_its_targets(spark, make_docs, odd_texts):
    rng = random.Random(1)
    texts = [" ".join(["w"] * rng.randrange(1, 60)) for _ in range(1500)] + odd_texts
    sources = [rng.choice(("hot", "hot", "hot", "B", "a", "é", None)) for _ in texts]
    docs = make_docs(texts, sources)
    rows = source_mix.mixed_sizes(docs).collect()
    assert len(rows) == len(texts)
    size = defaultdict(int)
    for r in rows:
        assert r["size"] == len(split_words(texts[r["doc_id"]]))
        size[sources[r["doc_id"]]] += r["size"]
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), 1.5 * sum(size.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        above = {s for s in open_sources if share[s] > 2 * size[s]}
        if not above:
            break
        for s in above:
            target[s] = 2.0 * size[s]
            left -= target[s]
        open_sources -= above
    target |= share
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        s = sources[r["doc_id"]]
        assert r["source_size"] == size[s] and math.isclose(r["target"], target[s], rel_tol=1e-9)
        assert r["taken"] <= 2 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in order)
    again = {(r["doc_id"], r["taken"]) for r in source_mix.mixed_sizes(docs.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in rows}
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    assert all(copies[r["doc_id"]] * r["size"] == r["taken"] for r in rows)
    assert source_mix.mixed_sizes(make_docs([])).count() == 0


def test_scores_equal_direct_backoff(spark, make_docs, odd_texts):
    # Beside so many words, all others are rare.
    texts = ["the cat sat on the mat", "the cat ran on", "a dog sat on the cat", "lone words here", *odd_texts,
             "many " * 2_500_000]
    rows = {r["doc_id"]: r for r in ngram_scores.log_likelihood(make_docs(texts)).collect()}
    words = [split_words(t) for t in texts]
    unigrams = Counter(w for own in words for w in own)
    total = sum(unigrams.values())
    pairs, holders = Counter(), defaultdict(set)
    for i, own in enumerate(words):
        for p in zip(own, own[1:]):
            pairs[p] += 1
            holders[p].add(i)
    for i, own in enumerate(words):
        score = math.log(unigrams[own[0]] / total) if own else 0.0
        for p in zip(own, own[1:]):
            known = len(holders[p]) > 1
            score += math.log(pairs[p] / unigrams[p[0]] if known else 0.4 * unigrams[p[1]] / total)
        assert rows[i]["n_words"] == len(own)
        assert math.isclose(rows[i]["log_score"], score, rel_tol=1e-9, abs_tol=1e-6), texts[i] and texts[i][:50]
    assert rows[4]["score_per_word"] is None
    assert ngram_scores.log_likelihood(make_docs([])).count() == 0


def test_all_words_meet_their_counts_in_a_join(make_docs, monkeypatch):
    docs = make_docs(["one two", "one two", "one"])
    monkeypatch.setattr(type(docs), "toPandas", lambda self: pytest.fail("word counts were collected"))
    assert sorted((r["doc_id"], r["n_words"]) for r in ngram_scores.log_likelihood(docs).collect()) == [(0, 2), (1, 2), (2, 1)]


def test_scoring_keeps_no_shuffle_files_of_counts(spark, make_docs):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f}

    before = shuffled()
    scores = ngram_scores.log_likelihood(make_docs(["one two three", "one two four", None]))
    until = time.monotonic() + 20  # Spark deletes them in the background.
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert sorted((r["doc_id"], r["n_known_pairs"]) for r in scores.collect()) == [(0, 1), (1, 1), (2, 0)]


def test_repeated_rows_score_alike(make_docs):
    docs = make_docs(["one two three", "one two four", None]).selectExpr("*", "1 AS word", "2 AS document", "3 AS known")
    rows = ngram_scores.log_likelihood(docs.unionAll(docs).unionAll(docs.filter("doc_id = 1"))).collect()
    assert sorted((r["doc_id"], r["n_known_pairs"]) for r in rows) == [(0, 2)] * 2 + [(1, 2)] * 3 + [(2, 0)] * 2
    assert len({round(r["log_score"], 9) for r in rows}) == 3


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    rows = [c + rng.normal(size=16) * rng.choice([0.02, 0.1, 0.2]) for c in centres for _ in range(12)]
    rows += [rng.normal(size=16) for _ in range(200)] + [rows[0]] * 40 + [rows[1] * 3]
    vectors = [[float(np.float32(x)) for x in r] for r in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.9 * near.sum()
    want = groups(range(len(x)), list(zip(*np.nonzero(near))))
    assert np.mean([got[i]["component_id"] == want[i] for i in range(len(x))]) >= 0.9
    for i in range(len(x), len(x) + len(odd)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert vector_dedup.near_duplicate_vectors(table.filter("vec_id < 0")).count() == 0
