"""Centroid clusters, quality rules and hard negatives against plain versions, on rows built here.

All texts, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartshare.llm.centroid_clusters import cluster_vectors
from chartshare.llm.hard_negatives import Codes, Query, hard_negatives, rotation
from chartshare.llm.quality_rules import judge_quality, text_counts

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, id string"


def odd_vectors(seed: int, n: int, size: int, groups: int) -> list[tuple]:
    """Grouped vectors with repeats, ties, nulls, zero and broken ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, size))
    rows = [
        (i, (centres[i % groups] + rng.normal(scale=0.4, size=size)).astype(np.float32).tolist(), int(rng.integers(3)), "x", "y")
        for i in range(n)
    ]
    rows += [(n + i, rows[i % min(5, n)][1], i % 3, None, None) for i in range(20)]
    broken = [None, [], [0.0] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [None] + [1.0] * (size - 1)]
    rows += [(n + 100 + i, vector, 1, "", "") for i, vector in enumerate(broken)]
    return rows + [(n + 200, rows[0][1], None, "", "")]


def grid(vector, scale):
    if vector is None or any(x is None or not np.isfinite(x) for x in vector):
        return None
    return np.floor(np.array(vector, dtype=np.float64) * scale).astype(np.int64)


@pytest.mark.parametrize(("n", "groups"), [(400, 5), (3, 1)])
def test_clusters_match_plain_rounds(spark, n, groups):
    rows = odd_vectors(n, n, 64, groups)
    points = {r[0]: grid(r[1], 1024) for r in rows if r[1] is not None and len(r[1]) == 64}
    points = {i: p for i, p in points.items() if p is not None}
    first = sorted(points, key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())[:8]
    centroids = [points[i] for i in first]

    def assign():
        found = {}
        for i, p in points.items():
            found[i] = min((int(((p - c) ** 2).sum()), k) for k, c in enumerate(centroids))
        return found

    for _ in range(10):
        now = assign()
        for k in range(len(centroids)):
            members = [points[i] for i, (_, c) in now.items() if c == k]
            if members:
                centroids[k] = np.sum(members, axis=0) // len(members)
    want = assign()
    got = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == want and len(got) == len(want)
    per_cluster = Counter()
    for distance, k in want.values():
        per_cluster[k] += distance
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (per_cluster[r.cluster], sum(per_cluster.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_vector_operators_take_empty_tables(spark):
    nothing = spark.createDataFrame([], VECTORS)
    assert cluster_vectors(nothing).collect() == []
    assert hard_negatives(nothing, F.col("vec_id") % 2 == 0).collect() == []


def test_intervals_hold_every_product():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(scale=40, size=(500, 24)) * rng.choice([0, 0.01, 1, 50], size=(500, 1))).astype(np.int64)
    turn = rotation(24)
    codes = Codes.of(vectors, turn)
    ones = np.bitwise_count(codes.words).sum(axis=1, dtype=np.int64)
    for vector in vectors[:100]:
        low, high = Query(vector, turn).bounds(codes, ones)
        exact = vectors @ vector
        assert (low <= exact).all() and (exact <= high).all()


@pytest.mark.parametrize("block", [7, 1000])
def test_hard_negatives_match_all_pairs(spark, block):
    rows = odd_vectors(5, 240, 12, 6)
    known = [(i, label, grid(v, 256)) for i, v, label, *_ in rows if label is not None and grid(v, 256) is not None]
    known = [(i, label, np.pad(v, (0, 12 - len(v)))) for i, label, v in known]
    want = set()
    for i, label, v in known:
        if i % 10 == 0:
            scores = sorted((-int(v @ w), j, other) for j, other, w in known)
            for p, positive, _ in [s for s in scores if s[2] == label and s[1] != i][:5]:
                fits = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                want |= {(i, positive, rank, j, -p, -n) for rank, (n, j, _) in enumerate(fits, 1)}
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, block=block).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 200


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated),
        len(lines), sum("A" <= c <= "Z" for c in text), sum("0" <= c <= "9" for c in text), sum(c in "!?.,;:" for c in text),
    )


def test_counts_of_whole_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t\n", "a", "a b a b a b", "x\nx\r\nx\n x\nx", "é ü 漢字 😀 A1!\n" * 3, "\n\n#|<>\n", "w " * 40_000]
    texts += ["".join(rng.choices(["a", "b", "é", " ", " ", "\n", "!", "7", "#", "Q", "\t"], k=rng.randint(1, 300))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in text_counts(docs).collect()}
    assert got == {i: plain_counts(text) for i, text in enumerate(texts)}


def test_learned_rules_tell_junk_from_prose(spark):
    rng = random.Random(7)

    def text(kind: int) -> str:
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
        end = {1: "!!", 2: "***"}.get(kind, "")
        return " ".join((w.upper() if kind == 1 else w) + end for w in words)

    kinds = [rng.choice([0, 0, 0, 1, 2]) for _ in range(900)]
    docs = [(i, text(kind), "a", "b") for i, kind in enumerate(kinds)] + [(900, None, "", ""), (901, "too short", "", ""), (None, text(0), "", "")]
    labels = [(i, int(not kind)) for i, kind in enumerate(kinds) if i < 500] + [(901, 1), (None, 0), (3, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, rule string, kept string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    got = judge_quality(table, known).collect()
    assert len(got) == len(docs)
    kept = {r.doc_id: r.kept for r in got}
    assert not kept[900] and not kept[901] and kept[None]
    held_out = range(500, 900)
    assert sum(kept[i] == (not kinds[i]) for i in held_out) >= 0.98 * len(held_out)
    # Without labels, and without rows, only the base rule speaks.
    unlabelled = judge_quality(table, known.limit(0)).collect()
    assert sum(r.kept for r in unlabelled) == 901
    assert judge_quality(table.limit(0), known).collect() == []
