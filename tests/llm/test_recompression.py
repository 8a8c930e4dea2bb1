"""Repeated passages against a plain search over all windows."""

import random
import re
from collections import Counter

from stormcart.llm.recompression import remove_repeated_passages


def expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[p : p + window]) for w in words for p in range(len(w) - window + 1))
    result = []
    for w in words:
        gone = {
            p + k for p in range(len(w) - window + 1) if seen[tuple(w[p : p + window])] > 1 for k in range(window)
        }
        result.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return result


def check(spark, texts, window):
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key string, n int").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(frame, window).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, window)


def test_equals_search_over_all_windows(spark):
    random.seed(5)
    vocabulary = ["the", "of", "é", "x" * 400, *(f"w{i}" for i in range(300))]
    draw = lambda n: [random.choice(vocabulary) for _ in range(n)]
    passages = [draw(n) for n in (34, 35, 36, 60, 200)]
    texts = ["", None, " \t\n", "one", " ".join(["the"] * 34), " ".join(["the"] * 36), " ".join(["of", "the"] * 40)]
    for _ in range(60):
        text = draw(random.randrange(80))
        for _ in range(random.randrange(4)):
            text += random.choice(passages) + draw(random.randrange(30))
        texts.append(random.choice([" ", "\n", " \x0b "]).join(text))
    texts += [texts[-1], texts[-1] + " more", " ".join(draw(50))]
    check(spark, texts, 35)
    check(spark, texts, 5)


def test_passages_that_begin_a_batch(spark):
    random.seed(6)
    draw = lambda n: [f"w{random.randrange(5000)}" for _ in range(n)]
    texts = []
    for n in [35] * 20 + [36, 50] * 10:
        passage = draw(n)
        texts += [passage + draw(20), draw(20) + passage + draw(20), draw(5)]
        texts += [passage] if n == 50 else []
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for rows in ("1", "3"):
            spark.conf.set(size, rows)
            check(spark, [" ".join(x) for x in texts], 35)
    finally:
        spark.conf.set(size, before)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    other = " ".join(f"v{i}" for i in range(40))
    frame = spark.createDataFrame([(1, text), (1, text), (None, other), (2, None), (1, "a")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(frame).collect())
    assert got == [(0, 40, 0), (1, 1, 0), (1, 40, 40), (1, 40, 40), (2, 0, 0)]
    assert remove_repeated_passages(frame.limit(0)).count() == 0
