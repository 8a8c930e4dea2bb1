"""Manifests against a plain recursive tree."""

from hashlib import sha256

import pytest

from stormcart.llm import manifest
from stormcart.llm.manifest import build_manifest, prove, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found_text string, leaves int"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return hashed(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed(*found[-1][k : k + 3]) for k in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, at):
    for nodes in tree[:-1]:
        begun = at // 3 * 3
        yield nodes[begun:at], nodes[at + 1 : begun + 3]
        at //= 3


def expected(rows):
    """All results, by going through one list per source."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for source in order:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees[source] = levels([leaf(*r[:5]) for r in by_source[source]])
    upper = levels([trees[x][-1][0] for x in order])
    found = []
    for place, source in enumerate(order):
        for at, row in enumerate(by_source[source]):
            path = [*siblings(trees[source], at), *siblings(upper, place)]
            node = leaf(*row[:4], row[5])
            for left, right in path:
                node = hashed(*left, node, *right)
            proof = hashed(*(x for left, right in path for x in left + right))
            root = upper[-1][0]
            found.append((row[0], leaf(*row[:5]), trees[source][-1][0], root, proof, node, node == root))
    return found


def made_up(sizes):
    """Invented documents; every third copy lacks its line breaks."""
    rows = []
    for source, size in sizes.items():
        for k in range(size):
            number = len(rows) * 7919 % 100_003
            text = [f"line {number}\nünd mehr\n", "", None, "one line"][k % 4]
            found = text.replace("\n", "") if text and k % 3 == 0 else text
            rows.append((number, source, "de" if k % 5 else None, None if text is None else len(text), text, found, 0))
    return rows


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("segment_levels", [2, 7])
def test_equals_plain_trees(spark, monkeypatch, segment_levels):
    monkeypatch.setattr(manifest, "SEGMENT_LEVELS", segment_levels)
    rows = made_up({None: 1, "": 2, "a": 3, "b": 4, "ä": 28, "Z": 82, "z": 9, "\U0001f600": 10})
    rows += [(None, "a", None, None, None, "", 0), (5, "b", "x", 1, "y", "y", 0), (5, "b", "x", 1, "y", "y", 0), (5, "b", "x", 1, "z", None, 0)]
    got = verify_documents(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert ordered(got.collect()) == ordered(expected(rows))


def test_one_document_and_none(spark):
    rows = [(1, "a", "en", 2, "ab", "ab", 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert ordered(verify_documents(frame).collect()) == expected(rows)
    assert verify_documents(frame.limit(0)).collect() == []


def test_proofs_of_some_leaves(spark):
    rows = [(k, "even" if k % 2 == 0 else "odd", hashed(str(k))) for k in range(50)]
    built = build_manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string"))
    for found in prove(built, built.leaves.where("doc_id in (7, 48)")).collect():
        node = found.leaf
        for run in found.path:
            node = hashed(run.left, node, run.right)
        assert node == built.root
        assert found.leaf == hashed(str(found.doc_id))
