"""Centroid clustering against plain Python integers; all vectors are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random

from tideway.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, id string, cluster string"


def _plain(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in start[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for k, members in groups.items():
            centres[k] = [sum(x) // len(members) for x in zip(*members)]
    return {(i, near(v)[1], near(v)[0]) for i, v in kept}, centres


def test_clusters_of_odd_vectors(spark):
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(3)]) for i in range(300)]
    rows += [(300 + i, [0.25, -0.5, 0.125]) for i in range(50)]  # equal vectors, on whole numbers
    rows += [(400, None), (401, [0.1, 0.2]), (402, [0.1, None, 0.3]), (403, [0.1, float("nan"), 0.3]),
             (404, [0.1, float("inf"), 0.3]), (405, [900.0, -900.0, 0.0]), (406, [])]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    found, clusters = cluster_vectors(frame, clusters=6, dimensions=3)
    expected, centres = _plain(rows, 6, 3)
    assert {tuple(r) for r in found.collect()} == expected
    ends = clusters.orderBy("cluster").collect()
    assert [r["centroid"] for r in ends] == centres
    assert [r["inertia"] for r in ends] == [sum(d for _, c, d in expected if c == k) for k in range(6)]
    assert {r["total_inertia"] for r in ends} == {sum(d for _, _, d in expected)}


def test_fewer_vectors_than_centroids(spark):
    frame = spark.createDataFrame([(1, [0.0, 0.0, 0.0], "", ""), (2, [1.0, 1.0, 1.0], "", ""), (None, [1.0, 1.0, 1.0], "", "")], SCHEMA)
    found, clusters = cluster_vectors(frame, dimensions=3)
    assert found.count() == clusters.count() == 3
    assert {r["distance"] for r in found.collect()} == {0}
    found, clusters = cluster_vectors(frame.limit(0), dimensions=3)
    assert found.count() == clusters.count() == 0
