"""Clusters against k-means in plain Python integers."""

import itertools
import math
import os
from hashlib import sha256

import numpy as np

from stormcart.llm import clusters
from stormcart.llm.clusters import cluster_vectors, hilbert_index, possible_centroids

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, centroids=16, rounds=3):
    usable = lambda v: v is not None and len(v) == 64 and None not in v and all(map(math.isfinite, v))
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if usable(v)]
    name = lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    centers = [v for _, v in sorted(kept, key=name)[:centroids]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, own in members.items():
            centers[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = {k: sum(d for _, d, c in found if c == k) for k in range(len(centers))}
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted(((i, k, d, total[k], sum(total.values()), digest[k]) for i, d, k in found), key=repr)


def collect(frame):
    return sorted(map(tuple, cluster_vectors(frame).collect()), key=repr)


def test_equals_plain_clusters(spark, monkeypatch):
    random = np.random.default_rng(3)
    rows = [((random.integers(-2, 3, 64) + random.standard_normal(64) * 0.1).tolist(), 0) for _ in range(200)]
    middle = random.standard_normal(64)
    rows += [((middle + random.standard_normal(64) * random.choice([0, 0.01])).tolist(), 1) for _ in range(300)]
    rows += [([k % 2 / 64] * 64, None) for k in range(20)]  # ties
    rows += [([40_000.5, -90_000.25] * 32, 1), (None, 1), ([], 1), ([1.0] * 63, 1), ([1.0] * 65, 1), ([None] + [1.0] * 63, 1),
             ([float("nan")] * 64, 1), ([1.0] * 63 + [float("-inf")], 1)]
    rows = [(k, [None if x is None else float(np.float32(x)) for x in v] if v is not None else None, label) for k, (v, label) in enumerate(rows)]
    rows += [rows[7], (None, rows[9][1], 2)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    wanted = expected(rows)
    assert collect(frame) == wanted
    monkeypatch.setattr(clusters, "BLOCK", 16)
    assert collect(frame) == wanted


def test_table_equals_plain_clusters(spark, data_root):
    frame = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet")).select("vec_id", "embedding", "label")
    assert collect(frame) == expected([tuple(r) for r in frame.collect()])


def test_few_vectors_and_none(spark):
    rows = [(k, [float(k)] * 64, None) for k in range(3)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert collect(frame) == expected(rows)
    assert collect(frame.limit(0)) == []
    assert cluster_vectors(frame.limit(0)).schema.names == cluster_vectors(frame).schema.names


def test_hilbert_curve_goes_from_neighbour_to_neighbour():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        places = hilbert_index(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_box_excludes_far_centroids_only():
    random = np.random.default_rng(5)
    left_out = 0
    for _ in range(200):
        vectors = random.integers(-50, 50, 4) + random.integers(0, 12, (30, 4)).astype(float)
        centers = random.integers(-60, 60, (9, 4)).astype(float)
        chosen = possible_centroids(vectors.min(axis=0), vectors.max(axis=0), centers)
        nearest = ((vectors[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(chosen)
        left_out += len(centers) - len(chosen)
    assert left_out > 800
