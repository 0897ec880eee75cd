"""Clustering by bit planes, against plain whole-number arithmetic."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from mealgrid.llm import centroids


def plain_clusters(rows, count, rounds, seed, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest()))
    middle, x = [np.array(v) for _, v in order[:count]], np.array([v for _, v in kept])
    for last in range(rounds + 1):
        distances = np.stack([((x - m) ** 2).sum(axis=1) for m in middle])
        cluster = distances.argmin(axis=0)
        if last < rounds:
            middle = [x[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else m
                      for k, m in enumerate(middle)]
    least = distances.min(axis=0)
    return sorted((i, int(k), int(d), int(least[cluster == k].sum()), int(least.sum()), middle[k].tolist())
                  for (i, _), k, d in zip(kept, cluster, least, strict=True))


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows],
                                 "vec_id long, embedding array<double>, cluster int, id string")


@pytest.mark.parametrize("spread", [1.0, 900.0])
def test_clusters_equal_plain_arithmetic(spark, spread):
    chance = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(chance.normal(0, spread, (300, 64)))]
    rows += [(300, rows[5][1]), (301, rows[5][1]), (302, None), (303, []), (304, [1.0] * 63),
             (305, [None] + [0.0] * 63), (306, [math.nan] + [0.0] * 63), (307, [math.inf] + [0.0] * 63)]
    found = centroids.cluster_vectors(table(spark, rows), count=5, rounds=3, seed=3, scale=1024).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, 5, 3, 3, 1024)


def test_few_equal_and_no_vectors(spark):
    same = [(1, [0.5] * 64), (2, [0.5] * 64), (2, [0.5] * 64)]
    found = centroids.cluster_vectors(table(spark, same)).collect()
    assert [(r.cluster, r.distance, r.inertia, r.centroid[0]) for r in found] == [(0, 0, 0, 512)] * 3
    assert centroids.cluster_vectors(table(spark, [])).count() == 0
    assert centroids.cluster_vectors(table(spark, [(1, None)])).count() == 0


def test_distances_that_no_long_holds_are_refused(spark):
    with pytest.raises(ValueError, match="too far apart"):
        centroids.cluster_vectors(table(spark, [(1, [1e9] + [0.0] * 63)]))
