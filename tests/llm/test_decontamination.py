"""Benchmark items found in documents, against a search of all items in all texts."""

import os
import random

from stormcart.llm import decontamination
from stormcart.llm.decontamination import common_subsequence, find_benchmark_items


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0] + [max(row[k + 1], 0) if x != y else row[k] + 1 for k, y in enumerate(b)]
        for k in range(1, len(row)):
            row[k] = max(row[k], row[k - 1])
    return row[-1]


def test_common_subsequence():
    random.seed(1)
    for _ in range(300):
        a, b = ([random.randrange(5) for _ in range(random.randrange(1, 40))] for _ in range(2))
        positions = {x: sum(1 << k for k, y in enumerate(a) if x == y) for x in a}
        assert common_subsequence(positions, len(a), b) == longest(a, b)


def example():
    random.seed(2)
    words = ["the", "of", "and", *(f"word{k}" for k in range(3000))]
    draw = lambda n: [random.choice(words[:3]) if random.random() < 0.4 else random.choice(words) for _ in range(n)]
    items = [draw(random.randrange(12, 60)) for _ in range(40)]
    for item in items:
        item[len(item) // 2] += "."
    texts, wanted = [], set()
    for d in range(400):
        text = draw(random.choice([5, 50, 500]))
        kind, i = random.randrange(8), random.randrange(40)
        item = list(items[i])
        if kind == 1:  # a few words changed
            for k in random.sample(range(len(item)), len(item) // 10):
                item[k] = "changed"
        if kind == 2:  # rewritten, but for the answer
            for k in random.sample(range(len(item) // 2), int(0.3 * len(item))):
                item[k] = "rewritten"
        if kind == 3:  # only a third of it
            item = item[: len(item) // 3]
        at = random.randrange(len(text))
        if kind < 4:
            text[at:at] = [x.upper() for x in item] if kind == 0 else item
            wanted |= {(d, i)} if kind < 3 else set()
        texts.append("\n".join(text))
    return texts, [" ".join(x) for x in items], wanted


def test_copies_and_paraphrases(spark, monkeypatch):
    texts, items, wanted = example()
    frame = spark.createDataFrame([(i, t, 3.0) for i, t in enumerate(texts)], "doc_id long, text string, share double").repartition(3)
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(frame, benchmark).collect()}
    assert got == wanted
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 15)
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(frame, benchmark).collect()} == wanted


def test_all_verbatim_items_of_a_table(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    texts = {r.doc_id: " ".join((r.text or "").split()) for r in read("documents").collect()}
    items = {r.item_id: " ".join(r.text.split()) for r in read("benchmark").collect()}
    got = {(r.doc_id, r.item_id): r.share for r in find_benchmark_items(read("documents"), read("benchmark")).collect()}
    copies = {(d, i) for d, text in texts.items() for i, item in items.items() if f" {item} " in f" {text} "}
    assert copies and copies <= got.keys() and all(got[x] == 1 for x in copies)


def test_items_that_many_documents_share(spark):
    random.seed(3)
    draw = lambda n, kind: [f"{kind}{random.randrange(100000)}" for _ in range(n)]
    for share in (0.2, 0.34, 0.5, 1):
        items = [draw(n, "word") for n in (5, 12, 30, 90)]
        texts, wanted = [], set()
        for d in range(100):
            text = draw(200, "rare")
            for i, item in enumerate(items):
                if (d + 25 * i) % 100 < 100 * share:
                    at = 50 * i + random.randrange(50)
                    text[at] = " ".join([text[at], *item])
                    wanted.add((d, i, 1.0))
            texts.append((d, " ".join(text)))
        documents = spark.createDataFrame(texts, "doc_id long, text string")
        benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
        assert {tuple(r) for r in find_benchmark_items(documents, benchmark).collect()} == wanted


def test_large_benchmark(spark):
    random.seed(4)
    items = [[f"word{random.randrange(20000)}" for _ in range(random.randrange(8, 60))] for _ in range(500)]
    texts = []
    for i, item in enumerate(items):
        text = [f"rare{random.randrange(100000)}" for _ in range(100)]
        at = random.randrange(100)
        texts.append((i, " ".join(text[:at] + item + text[at:])))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {tuple(r) for r in find_benchmark_items(documents, benchmark).collect()} == {(i, i, 1.0) for i in range(500)}


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, None), (3, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "A b c d e"), (7, "A b c d e"), (8, None), (9, " "), (None, "a")], "item_id long, text string")
    assert {tuple(r) for r in find_benchmark_items(documents, benchmark).collect()} == {(1, 7, 1.0)}
    assert find_benchmark_items(documents.limit(0), benchmark).count() == 0
    assert find_benchmark_items(documents, benchmark.limit(0)).count() == 0
