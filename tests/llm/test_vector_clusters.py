"""Centroid clustering against plain Python, and the curve that lays vectors out."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from aircast.llm import centroids, codes
from aircast.llm.centroids import cluster_vectors, curve_position, possible
from aircast.llm.codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance double"


@pytest.mark.parametrize("size,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_steps_along_the_curve_are_steps_in_the_grid(size, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), -1).reshape(-1, size)
    place = curve_position(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_a_box_keeps_every_centre_that_is_nearest_to_a_point_inside():
    rng = np.random.default_rng(4)
    for _ in range(200):
        centres, points = rng.normal(size=(9, 5)), rng.normal(size=(30, 5)) * rng.random() + rng.normal(size=5)
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        assert set(nearest) <= set(possible(points.min(0), points.max(0), centres))


def by_hand(rows, clusters, rounds, size, steps):
    kept = [(i, [math.floor(steps * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept)[:clusters]
    centres = [v for _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        own = [[] for _ in centres]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, sum(e for _, j, e in found if j == k), sum(e for _, _, e in found), digests[k])
                  for i, k, d in found)


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_equal_plain_python(spark, monkeypatch, rounds):
    monkeypatch.setattr(centroids, "ROWS_PER_BLOCK", 7)
    rng = np.random.default_rng(rounds)
    middles = rng.normal(size=(5, 6))
    vectors = [np.float32(middles[k % 5] + rng.normal(size=6) * 0.2).tolist() for k in range(150)]
    vectors += [vectors[0]] * 60 + [[0.5] * 6, [-0.5] * 6]  # many copies, and ties
    vectors += [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")]]
    rows = list(enumerate(vectors)) + [(3, vectors[3])]
    df = spark.createDataFrame([(i, v, "x", 1.5) for i, v in rows], SCHEMA)
    found = cluster_vectors(df, clusters=4, rounds=rounds, size=6)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 4, rounds, 6, 1024)


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(none).count() == 0
    one = spark.createDataFrame([(1, [0.25, 1.0], None, None)], SCHEMA)
    assert [(r.cluster, r.distance, r.inertia) for r in cluster_vectors(one, size=2).collect()] == [(0, 0, 0)]
    with pytest.raises(Exception, match="exact distances"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 1.0], None, None)], SCHEMA), size=2).collect()


def codes_by_hand(rows, parts, entries, rounds, size, steps):
    kept = [(i, label, [[math.floor(steps * x) for x in v[p:p + size // parts]] for p in range(0, size, size // parts)])
            for i, v, label in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    books = [[v[p] for _, _, v in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for _, _, v in kept:
                own[nearest(p, v[p])[1]].append(v[p])
            books[p] = [[sum(x) // len(o) for x in zip(*o)] if o else e for o, e in zip(own, books[p])]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out = []
    for i, label, v in kept:
        found = [nearest(p, v[p]) for p in range(parts)]
        out.append((i, label, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), digest))
    return sorted(out)


@pytest.mark.parametrize("rounds,leaf", [(0, 3), (1, 3), (6, 3), (6, 48)])
def test_codes_equal_plain_python(spark, monkeypatch, rounds, leaf):
    monkeypatch.setattr(codes, "LEAF", leaf)
    monkeypatch.setattr(codes, "ROWS_PER_BLOCK", 90)
    rng = np.random.default_rng(rounds)
    middles = rng.normal(size=(7, 6))
    vectors = [np.float32(middles[k % 7] + rng.normal(size=6) * 0.1).tolist() for k in range(200)]
    vectors += [vectors[1]] * 70 + [[0.5] * 6, [-0.5] * 6]  # many copies, and equal entries at the start
    vectors += [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")]]
    rows = [(300 - i if i % 7 else i // 7, v, f"{i % 3}") for i, v in enumerate(vectors)] + [(0, vectors[0], "0")]
    df = spark.createDataFrame([(i, v, label, 1.5) for i, v, label in rows],
                               "vec_id long, embedding array<float>, code_label string, error double")
    found = compress_vectors(df, parts=3, entries=5, rounds=rounds, size=6)
    assert found.columns == ["vec_id", "code_label", "code", "error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == codes_by_hand(rows, 3, 5, rounds, 6, 4096)


def test_codes_of_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert compress_vectors(none).count() == 0
    one = spark.createDataFrame([(1, [0.25, 1.0], None, None)], SCHEMA)
    assert [(r.code, r.error) for r in compress_vectors(one, parts=2, size=2).collect()] == [("0000", 0)]
