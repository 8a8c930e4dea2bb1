"""Toxicity grades by cumulative-link ordinal regression.

A text's features are the shares of its words and word beginnings, by hash. One weight per
feature is shared by all grades; ordered thresholds on the weighted sum tell them apart:
P(grade > k) = 1 / (1 + exp(threshold_k - score)). The expected severity is the sum of these
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormcart.llm.rows import read_table, sample_rows
from stormcart.llm.text import SpanHasher, blocks, find_words

FEATURES = 1 << 19
BEGINNING = 5

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 8_000

#: Toxic documents are graded 1 to GRADES by the share of telling words.
GRADES = 3

#: Standard deviations by which a feature must tell toxic and harmless documents apart.
SIGNIFICANCE = 5.0

#: Expected severity from which a document is rejected.
REJECTED = 0.5

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two features for each word (itself and its first bytes, lower-cased), and words per text."""
    words = find_words(column)
    hasher = SpanHasher(_LOWER[words.data] + np.uint64(1))
    whole = hasher.spans(words.starts, words.ends)
    begun = hasher.spans(words.starts, np.minimum(words.starts + BEGINNING, words.ends)) + np.uint64(7)
    return (np.stack([whole, begun], axis=1) % np.uint64(FEATURES)).astype(np.int32).reshape(-1), words.counts


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct features and their shares."""
    for batch in blocks(batches):
        features, counts = _features(batch.column("text"))
        found = [np.unique(x, return_counts=True) for x in np.split(features, np.cumsum(2 * counts)[:-1])]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("toxic").cast(pa.int32()),
                pa.array([x.tobytes() for x, _ in found], type=pa.binary()),
                pa.array([(n / max(1, n.sum() / 2)).astype(np.float32).tobytes() for _, n in found], type=pa.binary()),
            ],
            names=["toxic", "features", "shares"],
        )


@dataclass
class SeverityModel:
    weights: np.ndarray  # one a feature
    thresholds: np.ndarray  # ascending; none if there was nothing to learn

    def severity(self, scores: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))).sum(axis=1)


def _significant(toxic: np.ndarray, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Features that toxic and harmless documents hold in shares SIGNIFICANCE deviations apart."""
    n, n_toxic = len(toxic), int(toxic.sum())
    holds = np.bincount(feature, minlength=FEATURES)
    with_toxic = np.bincount(feature[toxic[row] == 1], minlength=FEATURES)
    rate = (holds + 1) / (n + 2)
    gap = with_toxic / n_toxic - (holds - with_toxic) / (n - n_toxic)
    return np.abs(gap) > SIGNIFICANCE * np.sqrt(rate * (1 - rate) * (1 / n_toxic + 1 / (n - n_toxic)))


def _grades(toxic: np.ndarray, row: np.ndarray, feature: np.ndarray, share: np.ndarray) -> np.ndarray:
    """0 for harmless documents; toxic ones by how much of them are words that harmless ones lack."""
    with_toxic = np.bincount(feature[toxic[row] == 1], minlength=FEATURES)
    with_other = np.bincount(feature[toxic[row] == 0], minlength=FEATURES)
    rate = lambda n, of: (n + 0.5) / (of + 1)
    telling = (rate(with_toxic, toxic.sum()) > 5 * rate(with_other, (1 - toxic).sum())) & (with_toxic > 2)
    amount = np.bincount(row, weights=share * telling[feature], minlength=len(toxic))
    cuts = np.quantile(amount[toxic == 1], np.arange(1, GRADES) / GRADES)
    return np.where(toxic == 1, 1 + np.searchsorted(cuts, amount, side="left"), 0)


def fit_ordinal(rows: int, row: np.ndarray, feature: np.ndarray, value: np.ndarray, grades: np.ndarray, steps: int = 300) -> SeverityModel:
    """Fit weights and thresholds by gradient steps on all given rows."""
    levels = int(grades.max()) if rows else 0
    if not levels or not grades.min() == 0:
        return SeverityModel(np.zeros(FEATURES, dtype=np.float32), np.empty(0))
    used, feature = np.unique(feature, return_inverse=True)
    scale = 1 / max(1e-9, np.sqrt(np.mean(value**2)))
    value = value * scale
    above = grades[:, None] > np.arange(levels)  # is the grade over each threshold?
    balance = np.where(grades > 0, 0.5 / (grades > 0).sum(), 0.5 / (grades == 0).sum())[:, None]
    weights, low, gaps = np.zeros(len(used)), np.zeros(1), np.zeros(levels - 1)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, low, gaps)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([low, np.exp(gaps)]))
        score = np.bincount(row, weights=value * weights[feature], minlength=rows)
        error = (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))) - above) * balance
        by_threshold = -error.sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradients = (
            np.bincount(feature, weights=value * error.sum(axis=1)[row], minlength=len(used)) + 1e-5 * weights,
            later[:1],
            later[1:] * np.exp(gaps),
        )
        for x, g, (mean, square) in zip((weights, low, gaps), gradients, state, strict=True):  # Adam
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    found = np.zeros(FEATURES, dtype=np.float32)
    found[used] = weights * scale
    return SeverityModel(found, np.cumsum(np.concatenate([low, np.exp(gaps)])))


def fit_severity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SeverityModel:
    """Fit the model on at most ``limit`` labelled documents (labels: doc_id, toxic 0 or 1)."""
    labels = sample_rows(labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null"), "doc_id", limit)
    rows = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    found = rows.mapInArrow(_training_rows, "toxic int, features binary, shares binary").toArrow()
    toxic = found.column("toxic").to_numpy()
    features = [np.frombuffer(x, dtype=np.int32) for x in found.column("features").to_pylist()]
    shares = [np.frombuffer(x, dtype=np.float32) for x in found.column("shares").to_pylist()]
    del found
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(FEATURES, dtype=np.float32), np.empty(0))
    row = np.repeat(np.arange(len(toxic), dtype=np.int32), [len(x) for x in features])
    feature, share = np.concatenate(features), np.concatenate(shares)
    kept = _significant(toxic, row, feature)[feature]
    row, feature, share = row[kept], feature[kept], share[kept]
    return fit_ordinal(len(toxic), row, feature, share, _grades(toxic, row, feature, share))


def _severity(column: pa.Array, model: SeverityModel) -> np.ndarray:
    features, counts = _features(column)
    sums = np.concatenate([[0.0], np.cumsum(model.weights[features], dtype=np.float64)])
    scores = np.diff(sums[np.concatenate([[0], np.cumsum(2 * counts)])]) / np.maximum(counts, 1)
    return np.where(counts > 0, model.severity(scores), 0.0)


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Give every document its expected severity, from 0 to GRADES, and whether it is rejected.

    Whole texts are scored. A null text or one without words has severity 0. Returns
    doc_id, severity and rejected for each input row; repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            severity = _severity(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(severity), pa.array(severity >= REJECTED)],
                names=["doc_id", "severity", "rejected"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, severity double, rejected boolean")


def without_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents that are not rejected, with all their columns; those without a text stay."""

    @F.arrow_udf(T.BooleanType())
    def accepted(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        severity = [_severity(x.column("text"), model) for x in blocks(iter([batch]))]
        return pa.array(np.concatenate([*severity, np.empty(0)]) < REJECTED)

    return documents.where(accepted("text"))


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of every document, by a model fitted on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return score_severity(documents, fit_severity(documents, read_table(spark, folder, "labels")))
