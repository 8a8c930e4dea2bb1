"""Secrets in texts: fixed patterns, and spans that a linear-chain CRF adds.

The chain tags each word as the begin of a secret, inside one or outside. A word's scores
come from its shape, its neighbours' shapes and names, and the shape of the whole text. The
model learns from what the patterns find in a sample, so it adds values that stand and look
like known secrets but miss a pattern. Viterbi finds the best tags of whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.rows import read_table, sample_rows
from stormcart.llm.text import Words, blocks, find_words

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Documents of which the chain model learns at most.
TRAINING_DOCUMENTS = 8_000

#: It learns from stretches of so many words: at most SECRET_STRETCHES of a document's that hold
#: secrets, and PLAIN_STRETCHES from anywhere in it.
STRETCH = 16
SECRET_STRETCHES = 32
PLAIN_STRETCHES = 4

#: Holds back weights that rest on few examples, such as those of the words around one secret.
PENALTY = 1e-3

OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES, NAMES, FILES = 256, 1024, 4
_OFFSETS = np.cumsum([0, SHAPES, SHAPES, SHAPES, NAMES, NAMES])
PADDING = int(_OFFSETS[-1]) + FILES  # stands for words after a text's end
FEATURES = PADDING + 1

Span = tuple[int, int, int]  # start, end, index of its kind
KINDS = ("assign", "access", "hex", "chain")


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind; in code points, ends exclusive."""
    found: list[Span] = []
    lower = text.lower()
    if any(x in lower for x in ASSIGN_NAMES):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], x[2]))


_CLASSES = np.zeros((256, 4), dtype=np.int32)  # digit, capital, small letter, sign
_CLASSES[48:58, 0] = _CLASSES[65:91, 1] = _CLASSES[97:123, 2] = 1
_CLASSES[128:, 2] = 1
_CLASSES[33:127, 3] = 1 - _CLASSES[33:127, :3].sum(axis=1)


def word_features(words: Words) -> np.ndarray:
    """Indexes of each word's six features: own, previous and next shape, both names, file."""
    n = len(words.starts)
    size = words.ends - words.starts
    shape = np.minimum(np.log2(size + 1).astype(np.int64), 7) * 32
    for k in range(4):
        count = np.concatenate([[0], np.cumsum(_CLASSES[words.data, k], dtype=np.int64)])
        count = count[words.ends] - count[words.starts]
        if k == 0:
            many = 2 * count > size
            shape += many * 16
        shape += (count > (k == 1) * (_CLASSES[words.data[words.starts], 1])) * (1 << k)
    name = (words.hashes() % np.uint64(NAMES)).astype(np.int64)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    with_digits = np.bincount(text, weights=shape & 1, minlength=len(words.counts)) / np.maximum(words.counts, 1)
    file = np.digitize(with_digits, [0.001, 0.02, 0.2])[text]
    found = np.zeros((n, 6), dtype=np.int64)
    found[:, 0] = shape
    found[1:, 1], found[:-1, 2] = shape[:-1], shape[1:]
    found[1:, 3], found[:-1, 4] = name[:-1], name[1:]
    first, last = words.first[:-1][words.counts > 0], words.first[1:][words.counts > 0] - 1
    found[first, 1] = found[first, 3] = found[last, 2] = found[last, 4] = 0
    found[:, 5] = file
    return found + _OFFSETS


@dataclass
class Chain:
    """Scores of each tag by feature, of each step between tags, and of the first tag."""

    emit: np.ndarray  # (FEATURES, 3)
    step: np.ndarray  # (3, 3), from and to

    def scores(self, features: np.ndarray) -> np.ndarray:
        found = self.emit[features[:, 0]].copy()
        for k in range(1, features.shape[1]):
            found += self.emit[features[:, k]]
        return found


def best_tags(chain: Chain, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The tags of the highest total score for each text; OUTSIDE wins ties, then BEGIN.

    A word is surely outside if that beats its other tags by more than all that the steps
    around it could make good. Texts fall apart there, and the few stretches between are
    searched side by side.
    """
    n = len(scores)
    tags = np.zeros(n, dtype=np.int8)
    finite = chain.step[np.isfinite(chain.step)]
    doubt = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= 2 * (finite.max() - finite.min()) + 1e-6
    begins = np.zeros(n + 1, dtype=bool)
    begins[first] = True
    start = doubt & ~np.concatenate([[False], doubt[:-1]]) | doubt & begins[:-1]
    starts = np.flatnonzero(start)
    stops = np.flatnonzero(doubt & (np.append(~doubt[1:], True) | begins[1:])) + 1
    order = np.argsort(starts - stops, kind="stable")
    starts, sizes = starts[order], (stops - starts)[order]
    if not len(starts):
        return tags
    # A text begins as if after a word outside, and what follows a stretch is outside or nothing.
    best = chain.step[OUTSIDE] + scores[starts]
    back: list[np.ndarray] = []
    ends = np.empty((len(starts), 3))
    for k in range(1, int(sizes[0]) + 1):
        active = int(np.searchsorted(-sizes, -k, side="left"))  # stretches longer than k
        ends[active : len(best)] = best[active:]
        if not active:
            break
        ways = best[:active, :, None] + chain.step
        back.append(ways.argmax(axis=1).astype(np.int8))
        best = ways.max(axis=1) + scores[starts[:active] + k]
    closes = np.append(~begins[1:-1], False)[starts + sizes - 1]
    tag = (ends + np.where(closes[:, None], chain.step[:, OUTSIDE], 0)).argmax(axis=1)
    for k in range(int(sizes[0]) - 1, -1, -1):
        active = int(np.searchsorted(-sizes, -k, side="left"))
        tags[starts[:active] + k] = tag[:active]
        if k:
            tag[:active] = back[k - 1][np.arange(active), tag[:active]]
    return tags


def _characters(words: Words) -> np.ndarray:
    """For each byte position, how many characters begin before it."""
    return np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])


def _known_tags(words: Words, texts: list[str | None]) -> np.ndarray:
    """The tags that the patterns give."""
    tags = np.zeros(len(words.starts), dtype=np.int8)
    at = _characters(words)
    for text, value in enumerate(texts):
        for start, end, _ in pattern_spans(value or ""):
            own = slice(words.first[text], words.first[text + 1])
            base = at[words.bounds[text]]
            low = words.first[text] + np.searchsorted(at[words.ends[own]] - base, start, side="right")
            high = words.first[text] + np.searchsorted(at[words.starts[own]] - base, end, side="left")
            fresh = tags[low] == OUTSIDE
            tags[low:high] = INSIDE
            tags[low] = BEGIN if fresh else tags[low]
    return tags


def _evenly(values: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` of the values, from all over their range."""
    return values if len(values) <= count else values[np.linspace(0, len(values) - 1, count).astype(np.int64)]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each text: some around known secrets, and some from all over it."""
    for batch in blocks(batches):
        words = find_words(batch.column("text"))
        tags, features = _known_tags(words, batch.column("text").to_pylist()), word_features(words)
        found = []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            secrets = a + _evenly(np.flatnonzero(tags[a:b] == BEGIN), SECRET_STRETCHES)
            before = np.maximum(secrets - STRETCH // 2, a)
            around = np.where(tags[before] == INSIDE, secrets, before)  # none begins within a secret
            anywhere = _evenly(np.arange(a, max(b - STRETCH, a) + (b > a)), PLAIN_STRETCHES)
            for start in np.unique(np.concatenate([around, anywhere[tags[anywhere] != INSIDE]])):
                size = min(STRETCH, b - start)
                stretch = np.full((STRETCH, features.shape[1]), PADDING, dtype=np.int32)
                known = np.zeros(STRETCH, dtype=np.int8)
                stretch[:size], known[:size] = features[start : start + size], tags[start : start + size]
                found.append((stretch.tobytes(), known.tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], type=pa.binary()) for k in range(2)], names=["features", "tags"])


def fit_chain(features: np.ndarray, tags: np.ndarray, turns: int = 80) -> Chain:
    """Fit by conditional likelihood on sequences of one length: (sequence, word, feature)."""
    n, length, _ = features.shape
    emit, step = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    true_step = np.zeros((3, 3))
    before = np.concatenate([np.zeros((n, 1), dtype=np.int8), tags[:, :-1]], axis=1)
    np.add.at(true_step, (before, tags), 1)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (emit, step)]
    truth = np.eye(3)[tags]
    flat = features.reshape(n * length, -1).astype(np.int64)
    columns = [x.copy() for x in flat.T]
    shares = lambda x, axes: x / x.sum(axis=axes, keepdims=True)
    for turn in range(1, turns + 1):
        scores = Chain(emit, step).scores(flat).reshape(n, length, 3)
        odds, change = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(step)
        # Only the proportions between tags matter, so each place is scaled to a sum of 1.
        forward, backward = np.empty((n, length, 3)), np.ones((n, length, 3))
        forward[:, 0] = shares(change[OUTSIDE] * odds[:, 0], 1)
        for k in range(1, length):
            forward[:, k] = shares(forward[:, k - 1] @ change * odds[:, k], 1)
        for k in range(length - 2, -1, -1):
            backward[:, k] = shares((odds[:, k + 1] * backward[:, k + 1]) @ change.T, 1)
        each = shares(forward * backward, 2)
        pairs = shares(forward[:, :-1, :, None] * change * (odds * backward)[:, 1:, None, :], (2, 3))
        expected = pairs.sum(axis=(0, 1))
        expected[OUTSIDE] += each[:, 0].sum(axis=0)
        error = (each - truth).reshape(-1, 3)
        slope = np.stack([sum(np.bincount(f, weights=e, minlength=FEATURES) for f in columns) for e in error.T.copy()], axis=1)
        slopes = (slope / n + PENALTY * emit, (expected - true_step) / n + PENALTY * step)
        for x, g, (mean, square) in zip((emit, step), slopes, state, strict=True):  # Adam
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x -= 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return Chain(emit, step)


def fit_secrets(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Chain | None:
    """Fit the chain on at most ``limit`` documents; None if the patterns find nothing there."""
    sample = sample_rows(documents.select("doc_id", "text").where("doc_id is not null and text is not null"), "doc_id", limit)
    rows = sample.select("text").mapInArrow(_examples, "features binary, tags binary").toArrow()
    tags = [np.frombuffer(x, dtype=np.int8) for x in rows.column("tags").to_pylist()]
    if not any(x.any() for x in tags):
        return None
    features = np.stack([np.frombuffer(x, dtype=np.int32).reshape(STRETCH, -1) for x in rows.column("features").to_pylist()])
    return fit_chain(features, np.stack(tags))


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[0] < x[1] and x[0] < span[1] for x in others)


def find_secrets(documents: DataFrame, chain: Chain | None) -> DataFrame:
    """Find the secrets of every whole text.

    Returns one row per input row: doc_id and ``secrets``, a list of (kind, start, end) by
    start and then kind, in characters, ends exclusive. Kinds are assign, access and hex for
    the patterns, and chain for spans of words that only the model tags; such a span never
    overlaps one of a pattern. A null or empty text has none. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [pattern_spans(x or "") for x in batch.column("text").to_pylist()]
            if chain is not None:
                words = find_words(batch.column("text"))
                tags = best_tags(chain, chain.scores(word_features(words)), words.first)
                begins = np.flatnonzero((tags == BEGIN) | (tags == INSIDE) & (np.concatenate([[0], tags[:-1]]) == OUTSIDE))
                if len(begins):
                    at, text = _characters(words), np.searchsorted(words.first, begins, side="right") - 1
                    for k, d in zip(begins.tolist(), text.tolist(), strict=True):
                        end = k + 1
                        while end < words.first[d + 1] and tags[end] == INSIDE:
                            end += 1
                        base = at[words.bounds[d]]
                        span = (int(at[words.starts[k]] - base), int(at[words.ends[end - 1]] - base), 3)
                        if not _overlaps(span, found[d]):
                            found[d].append(span)
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in sorted(x, key=lambda x: (x[0], x[2]))] for x in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, type=kind)], names=["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of those and a list of all."""
    documents = read_table(spark, folder, "documents")
    found = find_secrets(documents, fit_secrets(documents))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = joined(F.filter("secrets", lambda x: x["kind"] != "chain"))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
