"""Clustering of integer vectors against a plain loop over all distances."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from pointscope.llm.centroid_clusters import Bisectors, cluster_vectors


def plain_clusters(rows, k, rounds, seed):
    """(id, cluster, distance) of every vector by computing every distance."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for i, vs in members.items():
            centroids[i] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *reversed(nearest(v))) for i, v in rows]
    return found, centroids


def test_tournament_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(4)
    points, centroids = rng.integers(-3, 4, (3000, 3)), rng.integers(-3, 4, (40, 3))  # many ties
    squares = ((points[:, None] - centroids[None]) ** 2).sum(-1)
    nearest, distance = Bisectors(centroids).nearest(points)
    assert (nearest == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def test_components_beyond_exact_range_are_refused():
    with pytest.raises(ValueError, match="64-bit"):
        Bisectors(np.array([[0, 0], [1, 1]])).nearest(np.array([[2**31, 0]]))


def test_clusters_equal_the_plain_loop_on_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i, [rng.randint(-4, 4) for _ in range(4)]) for i in range(300)]
    rows += rows[:20] + [(7, [9, 9, 9, 9]), (None, [1, 2, 3, 4])] + [(1000 + i, [0, 0, 0, 0]) for i in range(150)]
    odd = [(2000, None), (2001, []), (2002, [1, 2, 3]), (2003, [1, 2, None, 4]), (2004, [1] * 5)]
    table = spark.createDataFrame([(i, v, "x", i) for i, v in rows + odd], "vec_id long, vector array<long>, cluster string, distance long")
    got = cluster_vectors(table.repartition(5), 4, k=6, rounds=3, seed=2).collect()
    expected, centroids = plain_clusters(rows, 6, 3, 2)

    def order(found):
        return sorted(found, key=lambda r: tuple(-1 if x is None else x for x in r))

    assert order((r.vec_id, r.cluster, r.distance) for r in got) == order(expected)
    for r in got:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)


def test_fewer_vectors_than_centroids_and_none(spark):
    few = spark.createDataFrame([(1, [1, 1]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert {(r.vec_id, r.distance) for r in cluster_vectors(few, 2).collect()} == {(1, 0), (2, 0)}
    assert cluster_vectors(few.limit(0), 2).count() == 0
