"""Hard negatives, exact duplicates and lexical search against brute-force versions. All rows are invented for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup, hard_negatives, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t", "!?", "x", "\x7fİiß 中文 \U0001f600b", "é É", "Same text", "sAME TEXT", "Same text ",
       "z" * 200_000, "Z" * 200_000, "word " * 40_000]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_filters_keep_every_fingerprint_and_count():
    r = np.random.default_rng(1)
    for width in (64, 61):
        parts = []
        for n in (1, 2, 700):
            prints = np.unique(r.integers(0, 2**width, n, dtype=np.uint64) >> np.uint64(r.integers(0, 40)))
            counts = r.choice([1, 2, 254, 255, 70_000], len(prints))
            got = exact_dedup.unpack(*exact_dedup.pack(prints, counts, width), width)
            assert (got[0] == prints).all() and (got[1] == counts).all()
            parts.append(got)
        merged = dict(zip(*exact_dedup.add_up(*map(np.concatenate, zip(*parts, parts[0])))))
        expected = Counter()
        for prints, counts in [*parts, parts[0]]:
            expected.update(dict(zip(prints, counts)))
        assert merged == expected


@pytest.mark.parametrize("case", ["short tables", "long tables", "equal fingerprints"])
def test_exact_duplicates_match_brute_force(spark, monkeypatch, case):
    r = random.Random(2)
    texts = ODD + [r.choice(["Alpha", "alpha", "beta", "Gamma delta"]) for _ in range(60)] + [f"only {i}" for i in range(30)]
    rows = [(i * 7 % 101, t, "a", "b") for i, t in enumerate(texts)]
    rows += [rows[20], (None, "alpha", "a", "b"), (None, "no number", "a", "b")]
    if case == "long tables":
        monkeypatch.setattr(exact_dedup, "BROADCAST_ROWS", 0)
    if case == "equal fingerprints":
        monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda c: F.length(c).cast("long"))
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, n string").repartition(5)
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[lower(t)].append(i)
    expected = []
    for i, t, *_ in rows:
        ids = groups[lower(t)]
        keep = max((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, hashlib.sha256(lower(t).encode()).hexdigest()))
    got = exact_dedup.exact_duplicates(df, segment_rows=20).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def ranked_by_hand(items, docs, k):
    words = [(i, [lower(w) for w in TERM.findall(t or "")]) for i, t in docs]
    n_docs, n_terms = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    holders = Counter(t for _, w in words for t in set(w))
    out = []
    for item, text in items:
        scores = []
        for i, w in words:
            m, tf = 75 + 25 * len(w) * n_docs // n_terms, Counter(w)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                        for t in map(lower, TERM.findall(text or "")) if tf[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("group_chars", [4_000_000, 300])
def test_lexical_search_matches_brute_force(spark, group_chars):
    r = random.Random(3)
    make = lambda n: " ".join(r.choice("The the cat, dog. été 中文 w1 w2 w3".split() + [f"t{int(r.paretovariate(0.6))}"]) for _ in range(n))
    docs = [*enumerate(ODD + [make(r.randrange(1, 60)) for _ in range(150)])]
    docs += [(500 + i, docs[40][1]) for i in range(30)] + [(None, docs[40][1]), (None, None)]
    items = [(1, "the cat the"), (2, None), (3, "!?"), (4, "nowhere"), (5, docs[40][1]), (6, " ".join(f"t{i}" for i in range(1, 150))), (7, make(30))]
    df = spark.createDataFrame([(*x, "a", 0) for x in docs], "doc_id long, text string, rank string, score long").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search(asked, df, k=7, group_chars=group_chars)
    assert sorted(map(tuple, got.collect())) == ranked_by_hand(items, docs, 7)


def test_lexical_index_blocks_change_nothing(spark):
    docs = spark.createDataFrame([(i, f"a b{i % 3} a c{i % 5}") for i in range(50)], "doc_id long, text string").coalesce(1)
    vocabulary = {b"a": 0, b"b1": 1, b"c4": 2}
    for block in (7, 1000):
        index = lexical_search.index_documents(docs, vocabulary, "doc_id", "text", block_docs=block).collect()
        assert len(index) == -(-50 // block) and sum(x.n_terms for x in index) == 200
        held = Counter()
        for x in index:
            held.update(dict(zip(x.terms, x.holders)))
        assert held == {0: 50, 1: 17, 2: 10}


def test_score_intervals_hold():
    r = np.random.default_rng(4)
    x, q = r.normal(size=(300, 64)) * 100, r.normal(size=(20, 64)) * 100
    x[0], q[0] = 0, 0
    codes, aligned, rest = hard_negatives.encode(x)
    for v in q:
        low, high = hard_negatives.intervals(v, codes, aligned, rest)
        assert (low <= x @ v).all() and (x @ v <= high).all()
    assert np.median((high - low) / (np.linalg.norm(x, axis=1) + 1) / np.linalg.norm(q[-1])) < 0.4


def mined_by_hand(rows, positives, negatives):
    rows = [(i, v, lab) for i, v, lab in rows if i is not None and v is not None and None not in v and lab is not None]
    width = max(len(v) for _, v, _ in rows)
    vectors = np.array([v + [0] * (width - len(v)) for _, v, _ in rows])
    out = []
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % 10:
            continue
        scores = vectors @ vectors[a]
        best = sorted((-int(s), i) for (i, _, lab), s in zip(rows, scores) if lab == label and i != anchor)[:positives]
        for s, other in best:
            inside = sorted((-int(t), i) for (i, _, lab), t in zip(rows, scores) if lab != label and 50 * -s <= 100 * t <= 95 * -s)[:negatives]
            out += [(anchor, other, rank, i, -s, -t) for rank, (t, i) in enumerate(inside, 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark):
    r = np.random.default_rng(5)
    vectors = (r.normal(size=(400, 70)) * 60 + r.normal(size=(4, 70))[r.integers(0, 4, 400)] * 40).astype(int).tolist()
    vectors[50:90] = [vectors[50]] * 40                              # copies, ties among them
    vectors[100], vectors[110], vectors[120] = [0] * 70, [5, -7], []
    rows = [(i, v, f"l{i % 4}" if i % 4 else "l1") for i, v in enumerate(vectors)]
    rows += [(1000, None, "l1"), (1010, [1, None], "l1"), (1020, vectors[3], None), (None, vectors[3], "l1"), (1030, vectors[3], "alone")]
    df = spark.createDataFrame([(*x, "a") for x in rows], "vec_id long, vector array<long>, label string, id string")
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, anchor_rows=15, candidate_rows=130)
    assert sorted(map(tuple, got.collect())) == mined_by_hand(rows, 5, 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items, vectors = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([], "vec_id long, vector array<long>, label int")
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert lexical_search.search(items, docs).count() == 0 and lexical_search.search(items.limit(0), docs).count() == 0
    assert hard_negatives.mine(vectors, F.col("vec_id") > 0).count() == 0
