"""Embedding links against all pairs."""

import os

import numpy as np

from stormcart.llm import embeddings
from stormcart.llm.embeddings import link_embeddings
from tests.llm.test_simhash import components


def expected(rows):
    usable = {}
    for i, v, label in rows:
        if v is not None and label is not None and None not in v and np.isfinite(v).all() and any(v):
            usable[i] = (label, np.asarray(v, dtype=np.float64))
    ids = list(usable)
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = [
        (i, j) for k, i in enumerate(ids) for j in ids[:k]
        if usable[i][0] == usable[j][0] and len(usable[i][1]) == len(usable[j][1]) and cosine(usable[i][1], usable[j][1]) >= 0.98
    ]
    label = components([r[0] for r in rows], links)
    degree = {r[0]: 0 for r in rows}
    for pair in links:
        for x in pair:
            degree[x] += 1
    return {i: (degree[i], label[i], label[i] == i) for i in degree}


def collect(frame):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(frame).collect()}


def test_equals_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(4)
    rows = []
    for _ in range(60):
        center = random.standard_normal(16)
        for _ in range(random.integers(1, 9)):
            rows.append(((center + random.standard_normal(16) * random.choice([0, 0.02, 0.15])).tolist(), int(random.integers(3))))
    center = random.standard_normal(16)
    rows += [((center + random.standard_normal(16) * 0.02).tolist(), 1) for _ in range(300)]
    rows += [(None, 1), ([0.0] * 16, 1), ([None] + [1.0] * 15, 1), ([float("nan")] * 16, 1), ([float("inf")] * 16, 1),
             ([1.0] * 16, None), ([1.0] * 16, None), ([1.0, 2.0], 1), ([2.0, 4.0], 1), ([], 1)]
    order = random.permutation(len(rows)).tolist()
    rows = [(i, *rows[k], 0) for i, k in enumerate(order)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, copies int").repartition(3)
    rounded = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label, _ in rows]
    wanted = expected(rounded)
    assert collect(frame) == wanted
    monkeypatch.setattr(embeddings, "PART", 50)
    assert collect(frame) == wanted


def test_table_equals_all_pairs(spark, data_root):
    frame = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    assert collect(frame) == expected([tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()])


def test_repeated_rows_missing_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(1, [1.0], 1), (1, [1.0], 1), (None, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in link_embeddings(frame).collect())
    assert got == [(0, 0, 0), (1, 1, 1), (1, 1, 1)]
    assert link_embeddings(frame.limit(0)).count() == 0


def test_pairs_among_many_vectors_of_one_direction(spark):
    """Nearly all planted pairs are found among 20,000 vectors with a mean cosine of 0.9."""
    random = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = unit(3 * unit(random.standard_normal((1, 64))) + unit(random.standard_normal((20_000, 64))))
    copies = unit(vectors[:1000] + 0.17 * unit(random.standard_normal((1000, 64))))
    assert ((vectors[:1000] * copies).sum(axis=1) > 0.98).all()
    rows = [(k, v.tolist(), 1) for k, v in enumerate(np.concatenate([vectors, copies]))]
    linked = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(20))
    component = {r.vec_id: r.component_id for r in linked.select("vec_id", "component_id").collect()}
    assert sum(component[k] == component[20_000 + k] for k in range(1000)) >= 950
