"""Secret spans against the plain patterns, and the chain against a search over all tags.

All credentials here are made up for the tests.
"""

import itertools
import os
import random
import re

import numpy as np

from stormcart.llm.secrets import FEATURES, Chain, best_tags, find_secrets, fit_secrets

PATTERNS = {
    "assign": r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def plain(text):
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            if kind == "assign" and len(m[2]) >= 12 or kind == "access" and len(m[0]) >= 18 or kind == "hex" and len(m[0]) >= 16:
                found.append((m.start(), k, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def example(n, seed):
    random.seed(seed)
    word = lambda: random.choice(["the", "Été", "of", "x1", "that", "value", "für", "漢字", "and.\nThen"])
    code = lambda letters, size: "".join(random.choice(letters) for _ in range(size))
    texts = []
    for _ in range(n):
        words = [word() for _ in range(random.randrange(20, 60))]
        for _ in range(random.randrange(3)):
            secret = random.choice([
                f'token = "{code("0123456789abcdef", 40)}"', f"password={code('abcXYZ019', random.randrange(8, 20))}",
                "AKIA" + code("ABCXYZ234", random.randrange(12, 17)), code("0123456789", 16), f"secret=token: {code('abc1', 14)}",
            ])
            words.insert(random.randrange(len(words)), secret)
        texts.append(" ".join(words))
    return texts


def test_patterns_stay_and_chain_adds(spark):
    odd = [None, "", " ", "AKIA" * 30, "a" * 20_000, "TOKEN='ABCDEFGHIJKL'", "toKen=abcdefghijklmnop", "key " * 30_000]
    texts = [*odd, *example(1000, 1)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, secrets int").repartition(3)
    chain = fit_secrets(frame)
    found = {r.doc_id: [tuple(x) for x in r.secrets] for r in find_secrets(frame, chain).collect()}
    for i, text in enumerate(texts):
        assert [x for x in found[i] if x[0] != "chain"] == plain(text)
    # Keys that are too short for their patterns look and stand like the others.
    held_out = example(1000, 2)
    short = [(i, m.start()) for i, t in enumerate(held_out) for m in re.finditer(r"\bAKIA[A-Z0-9]{12,13}\b", t)]
    again = spark.createDataFrame([*enumerate(held_out)], "doc_id long, text string")
    added = {(r.doc_id, x.start) for r in find_secrets(again, chain).collect() for x in r.secrets if x.kind == "chain"}
    assert sum(x in added for x in short) >= 0.9 * len(short) > 0
    # Hardly anything else is added but parts of made-up secrets.
    near = sum(re.search(r"AKIA|[=:\d]", held_out[i][start:].split(maxsplit=1)[0]) is not None for i, start in added)
    assert near >= 0.95 * len(added)


def test_plain_texts_stay_plain(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    added = find_secrets(documents, fit_secrets(documents)).selectExpr("explode(secrets) as s").where("s.kind = 'chain'")
    assert added.count() <= 2  # no secret there misses its pattern


def test_best_tags_equal_search_over_all():
    random = np.random.default_rng(6)
    for _ in range(60):
        chain = Chain(np.zeros((FEATURES, 3)), random.normal(0, 1, (3, 3)))
        sizes = random.integers(0, 6, 4)
        scores = random.normal(0, 3, (sizes.sum(), 3))
        scores[:, 0] += random.choice([0, 9], sizes.sum())
        first = np.concatenate([[0], np.cumsum(sizes)])
        tags = best_tags(chain, scores, first)
        for a, b in zip(first[:-1], first[1:], strict=True):
            total = lambda path: sum(chain.step[p, q] + s[q] for p, q, s in zip((0, *path), path, scores[a:b]))
            wanted = max(itertools.product(range(3), repeat=int(b - a)), key=total)
            assert tuple(tags[a:b]) == wanted


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "plain words"), (1, "plain words"), (None, None)], "doc_id long, text string")
    assert fit_secrets(frame) is None and fit_secrets(frame.limit(0)) is None
    assert [r.secrets for r in find_secrets(frame, None).collect()] == [[], [], []]
    assert find_secrets(frame.limit(0), None).count() == 0
