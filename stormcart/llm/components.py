"""Connected components of a link table, in distributed rounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcart.llm.rows import BROADCAST_ENTRIES
from stormcart.session import materialize


class Sets:
    """Disjoint sets of integers; each set's root is its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while (above := parent.get(top, top)) != top:
            top = above
        while (above := parent.get(x, x)) != top:
            parent[x], x = top, above
        return top

    def join(self, a: int, b: int) -> bool:
        """Unite the sets of a and b; false if they were one set already."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def first_reachable(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that its links reach."""
    found = np.arange(len(near))
    while True:
        least = np.where(near, found, len(near)).min(axis=1, initial=len(near))
        least = np.minimum(found, least)
        least = least[least]
        if (least == found).all():
            return found
        found = least


def _with_least(links: DataFrame, column: str, least: DataFrame) -> DataFrame:
    """Join links to a written table of their column's ids (with n, the links of each).

    The table is broadcast if it has at most BROADCAST_ENTRIES rows. Else only the ids with
    very many links are, which cannot be more than that; the others are shuffled.
    """
    count, total = least.agg(F.count("*"), F.sum("n")).first()
    if count <= BROADCAST_ENTRIES:
        return links.join(F.broadcast(least), column)
    many = F.col("n") > total / BROADCAST_ENTRIES
    large = F.broadcast(least.where(many))
    others = links.join(large.select(column), column, "left_anti").join(least.where(~many), column)
    return links.join(large, column).unionByName(others)


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id that its links reach.

    ``links`` has two integer columns; direction and repeats do not matter, and rows with a
    null or with two equal ids link nothing. Returns (id, component) for every id whose
    component is another, smaller id.

    Each round points neighbours at the smallest id around them, first the larger
    neighbours, then the smaller ones, until every component is a star. The number of
    rounds grows with the logarithm of the longest chain. A round's links are written to
    the shared folder, so a lost executor costs one round at most.
    """
    a, b = links.columns
    edges = materialize(
        links.select(F.col(a).cast("long").alias("high"), F.col(b).cast("long").alias("low")).where("high != low"), "links"
    )
    while True:
        both = edges.union(edges.select("low", "high")).toDF("id", "beside")
        least = both.groupBy("id").agg(F.least(F.min("beside"), F.first("id")).alias("least"), F.count("*").alias("n"))
        larger = _with_least(both.where("beside > id"), "id", materialize(least, "least"))
        large = materialize(larger.select(F.col("beside").alias("high"), F.col("least").alias("low")).distinct(), "links")
        least = materialize(large.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n")), "least")
        several = _with_least(large, "high", least.where("n > 1")).where("low != least").select("low", "least")
        edges = materialize(least.select("high", "least").union(several).toDF("high", "low").distinct(), "links")
        chained = edges.join(edges.select(F.col("high").alias("low")), "low", "left_semi")
        if least.where("n > 1").isEmpty() and chained.isEmpty():
            return edges.toDF("id", "component")
