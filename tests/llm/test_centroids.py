"""Clusters of vectors against k-means written out over plain integers."""

import hashlib
import math
import random

import numpy as np

from marketlens.llm.centroids import BASIS, cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<double>, label int, cluster int, coefficients string"


def by_hand(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))[:k]]
    assign = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[assign(v)].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, assign(v), distance(v, centroids[assign(v)])) for i, v in kept]
    inertia = {c: sum(d for _, x, d in found if x == c) for c in range(len(centroids))}
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, inertia[c], sum(inertia.values()), sha[c]) for i, c, d in found), key=repr)


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(50)]  # repeated vectors
    rows += [(500, None), (501, []), (502, [0.5] * 63), (503, [0.5] * 65), (504, [None] + [0.5] * 63), (505, [math.nan] * 64), (506, [math.inf] * 64)]
    rows += [(507, [0.0] * 64), (508, [-0.0004] * 64), (7, rows[7][1]), (None, [0.1] * 64)]
    df = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, cluster_vectors(df).collect()), key=repr) == by_hand(rows)


def test_few_vectors_none_and_huge_ones(spark):
    few = [(1, [0.5] * 64), (2, [0.25] * 64)]
    df = spark.createDataFrame([(*r, 1, 2, "x") for r in few], SCHEMA)
    assert sorted(map(tuple, cluster_vectors(df).collect()), key=repr) == by_hand(few)
    assert cluster_vectors(df.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e300] * 64, 1, 2, "x"), (2, [-1e300] * 64, 1, 2, "x")], SCHEMA)
    assert [r.distance for r in cluster_vectors(huge).collect()] == [0, 0]


def test_search_finds_the_first_of_equally_near_centroids():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-3, 4, (500, 64)), rng.integers(-3, 4, (9, 64))
    centroids[5] = centroids[2]
    all_distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    number, distance = nearest(vectors @ BASIS.T, centroids @ BASIS.T)
    assert (number == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
