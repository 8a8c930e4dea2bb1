"""Pairs of similar product names against a comparison of all pairs."""

import itertools
import random

import pytest

from stormcart.operators.products import similar_products

SALE = "category_name string, unit string, product_name string, supermarket_name string, price_unit_gbp double"


def test_pairs_equal_all_pairs(spark):
    random.seed(5)
    words = [*"abcdefgh", "Milk", "milk", "é"]
    names = {" ".join(random.choice(words) for _ in range(random.randrange(1, 9))) for _ in range(500)}
    names |= {"", "  ", "milk  a b", "Milk A B", "b a milk"}
    rows = [(random.choice("xy"), "kg", n, random.choice(["S", "T"]), random.choice([0.0, 2.0])) for n in sorted(names) for _ in range(3)]
    got = {(r.category_name, r.product_a, r.product_b): r.similarity for r in similar_products(spark.createDataFrame(rows, SALE)).collect()}
    wanted = {}
    for (x, a), (y, b) in itertools.combinations(sorted({(r[0], r[2]) for r in rows}), 2):
        one, other = ({w for w in n.lower().split(" ") if w} for n in (a, b))
        if x == y and one & other and 5 * len(one & other) >= 3 * len(one | other):
            wanted[x, a, b] = len(one & other) / len(one | other)
    assert got == pytest.approx(wanted) and len(got) > 100


def test_prices_and_sellers(spark):
    rows = [
        ("dairy", "l", "Own Milk 1l", "S", 1.0),
        ("dairy", "l", "Own Milk 1l", "T", 2.0),
        ("dairy", "l", "Own Milk 1l", "T", 0.0),
        ("dairy", "l", "milk 1l best own", "T", 0.0),
        ("dairy", "kg", "Own Milk 1l", "T", 1.0),
    ]
    frame = spark.createDataFrame(rows, SALE)
    assert [tuple(r) for r in similar_products(frame).collect()] == [("dairy", "l", "Own Milk 1l", "milk 1l best own", 0.75, 1, 1.5, None)]
    assert similar_products(frame.limit(0)).count() == 0
