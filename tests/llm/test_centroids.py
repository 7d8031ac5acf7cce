"""Centroid clusters against plain distances in Python's integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from wardstar.llm.centroids import Tournament, clustered

SCHEMA = "vec_id long, embedding array<double>, cluster string, vector int"


def expected(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    """Rows of (vec_id, cluster, distance, cluster_inertia, inertia, centroid) by comparing every vector with every centroid."""
    kept = [(i, [math.floor(256 * x) for x in e]) for i, e in rows if e and len(e) == 4 and all(x is not None and math.isfinite(x) for x in e)]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]
    for left in range(rounds, -1, -1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in kept]
        for n in range(len(centroids)) if left else ():
            if own := [v for (_, v), (_, m) in zip(kept, found, strict=True) if m == n]:
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    inertia = [sum(d for d, m in found if m == n) for n in range(len(centroids))]
    return [(i, n, d, inertia[n], sum(inertia), centroids[n]) for (i, _), (d, n) in zip(kept, found, strict=True)]


def ordered(rows: list[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("spread", [0.02, 2.0])
def test_clusters_equal_brute_force(spark, spread):
    rng = random.Random(4)
    rows = [(k // 2, [rng.choice([-1, 0, 1]) + rng.uniform(-spread, spread) for _ in range(4)]) for k in range(300)]
    rows += [(None, [0.5] * 4), (7, None), (8, []), (9, [1.0] * 3), (10, [1.0, None, 0.0, 0.0]), (11, [math.nan] * 4), (12, [math.inf, 0.0, 0.0, 0.0]), (13, [0.0] * 4), (14, [0.0] * 4)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    assert ordered(clustered(df, k=7, rounds=3, length=4).collect()) == ordered(expected(rows, 7, 3))


def test_fewer_vectors_than_centroids_and_none(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0], "", 0), (2, [0.0, 1.0], "", 0)], SCHEMA)
    found = clustered(df, k=5, length=2).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in sorted(found)] == [(1, 0, 0, 0), (2, 0, 0, 0)]
    assert clustered(df.limit(0)).collect() == []


def test_a_vector_halfway_stays_with_the_smaller_number():
    winner, distance = Tournament(np.array([[0, 4], [0, 0], [0, 4]])).nearest(np.array([[0, 2], [0, 1], [0, 9]]))
    assert winner.tolist() == [0, 1, 0] and distance.tolist() == [4, 1, 25]


def test_components_that_are_too_large_are_an_error(spark):
    with pytest.raises(Exception, match="beyond"):
        clustered(spark.createDataFrame([(1, [1e300], "", 0)], SCHEMA), length=1).collect()
