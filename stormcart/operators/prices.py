"""Price levels of supermarkets over the goods that they share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _levels(sellers: list[np.ndarray], items: np.ndarray, above: list[np.ndarray], n: int, base: int) -> np.ndarray:
    """Log price levels of ``n`` supermarkets over that of ``base``; NaN without a link to it.

    Each set of sellers has its number of items, and each seller's summed log price above the
    items' means. Least squares over supermarkets and items then needs supermarkets only.
    """
    matrix, right = np.zeros((n, n)), np.zeros(n)
    for who, count, amount in zip(sellers, items, above, strict=True):
        matrix[np.ix_(who, who)] += count * (np.eye(len(who)) - 1 / len(who))
        right[who] += amount
    linked = np.arange(n) == base
    while (more := linked | (matrix[:, linked] < 0).any(axis=1)).sum() > linked.sum():
        linked = more
    levels = np.where(np.arange(n) == base, 0.0, np.nan)
    others = np.flatnonzero(linked & (np.arange(n) != base))
    levels[others] = np.linalg.solve(matrix[np.ix_(others, others)], right[others])
    return levels


def price_levels(clean: DataFrame) -> DataFrame:
    """Each supermarket's monthly price level for like goods, with the largest seller at 100.

    A month's log prices are split by least squares into a part of the supermarket and one of the
    item (category and product name). The level is null where no chain of shared items leads to
    the reference, the supermarket with most priced sales. Items are added up by the set of
    supermarkets that sell them, so a month is solved from a few rows.

    Returns supermarket_name, month, n_items and price_level.
    """
    item = ["month", "category_name", "product_name"]
    priced = clean.where("price_gbp > 0 and price_gbp < double('infinity')").withColumn("month", F.trunc("capture_date", "month"))
    largest = priced.groupBy("supermarket_name").count().orderBy(F.desc("count"), "supermarket_name").first()
    base = largest["supermarket_name"] if largest else None

    prices = priced.groupBy(*item, "supermarket_name").agg(F.ln(F.avg("price_gbp")).alias("price"))
    offers = prices.groupBy(*item).agg(  # one offer a supermarket
        F.sort_array(F.collect_list(F.struct("supermarket_name", "price"))).alias("offers"), F.avg("price").alias("mean")
    )
    sellers = F.col("offers.supermarket_name").alias("sellers")
    each = offers.select("month", sellers, "mean", F.posexplode("offers").alias("place", "offer"))
    sums = each.groupBy("month", "sellers", "place").agg(F.count("*").alias("items"), F.sum(F.col("offer.price") - F.col("mean")).alias("above"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(key=rows["sellers"].map(tuple)).sort_values(["key", "place"])
        names = sorted({name for key in rows["key"] for name in key})
        number = {name: i for i, name in enumerate(names)}
        sets = [(np.array([number[x] for x in key]), part["items"].iloc[0], part["above"].to_numpy()) for key, part in rows.groupby("key")]
        who, items, above = zip(*sets, strict=True)
        n_items = np.zeros(len(names), dtype=np.int64)
        for some, count in zip(who, items, strict=True):
            n_items[some] += count
        levels = np.full(len(names), np.nan)
        if base in number:
            levels = _levels(who, items, above, len(names), number[base])
        levels = [None if np.isnan(x) else 100 * float(np.exp(x)) for x in levels]
        return pd.DataFrame({"supermarket_name": names, "month": rows["month"].iloc[0], "n_items": n_items, "price_level": levels})

    return sums.groupBy("month").applyInPandas(solve, "supermarket_name string, month date, n_items long, price_level double")
