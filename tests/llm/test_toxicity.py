"""Held-out accuracy of the severity model, and odd rows."""

import os

import numpy as np

from stormcart.llm.toxicity import FEATURES, SeverityModel, fit_ordinal, fit_severity, score_severity


def test_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    documents, labels = read("documents"), read("labels")
    model = fit_severity(documents, labels.where("doc_id % 3 > 0"))
    rows = score_severity(documents, model).join(labels.where("doc_id % 3 = 0 and toxic is not null"), "doc_id").collect()
    toxic = [r.rejected for r in rows if r.toxic]
    clean = [r.rejected for r in rows if not r.toxic]
    # A few documents with a toxic label hold no such word, so that no model can find them.
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.005 * len(clean)


def test_severity_follows_grades():
    random = np.random.default_rng(3)
    grades = random.integers(0, 4, 600)
    row = np.repeat(np.arange(600), 3)
    feature = np.tile([5, 6, 7], 600)
    value = np.stack([grades + random.normal(0, 0.3, 600) + 1, random.random(600), np.ones(600)], axis=1).reshape(-1)
    model = fit_ordinal(600, row, feature, value, grades, steps=600)
    assert (np.diff(model.thresholds) > 0).all()
    severity = model.severity((value * model.weights[feature]).reshape(-1, 3).sum(axis=1))
    means = [severity[grades == k].mean() for k in range(4)]
    assert all(abs(x - k) < 0.4 for k, x in enumerate(means))


def test_odd_rows(spark):
    weights = np.zeros(FEATURES, dtype=np.float32)
    frame = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "a " * 50_000, 1), (2, "x", 1), (2, "x", 1)], "doc_id long, text string, severity int")
    rows = score_severity(frame, SeverityModel(weights, np.array([0.0, 1.0]))).collect()
    assert len(rows) == 5 and [r.severity for r in rows[:2]] == [0.0, 0.0] and rows[3] == rows[4]
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    model = fit_severity(frame, labels)
    assert not any(r.rejected for r in score_severity(frame, model).collect())
    assert score_severity(frame.limit(0), fit_severity(frame.limit(0), labels.limit(0))).count() == 0
