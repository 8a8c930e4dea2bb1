"""Like products under different names, found by the words that their names share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCT = ("category_name", "unit", "product_name")


def name_words(name: Column) -> Column:
    """The distinct lower-cased words of a name, cut at spaces."""
    return F.array_distinct(F.filter(F.split(F.lower(name), " "), lambda x: x != ""))


def _rarest_first(products: DataFrame) -> DataFrame:
    """Products with their words in one order for all: those that few products have come first."""
    words = products.select(*PRODUCT, F.explode(name_words(F.col("product_name"))).alias("word"))
    used = words.groupBy("category_name", "unit", "word").agg(F.count("*").alias("products"))
    ordered = words.join(used, ["category_name", "unit", "word"]).groupBy(*PRODUCT)
    return ordered.agg(F.sort_array(F.collect_list(F.struct("products", "word")))["word"].alias("words"))


def similar_products(clean: DataFrame, shared: int = 3, of: int = 5) -> DataFrame:
    """Pairs of products of a category and unit whose names share at least ``shared / of`` of their words.

    Similarity is the number of words in both names over the number in either. Two names that are
    similar enough must share one of their rarest words, so only products with such a word in common
    are compared, and each pair only at the first word that both have. A name without words is in no pair.

    Returns category_name, unit, product_a and product_b (by code point), similarity,
    n_shared_supermarkets, and each product's mean positive unit price, null without one.
    """
    products = clean.groupBy(*PRODUCT).agg(
        F.collect_set("supermarket_name").alias("sellers"), F.avg(F.when(F.col("price_unit_gbp") > 0, F.col("price_unit_gbp"))).alias("price")
    )
    known = products.join(_rarest_first(products), [*PRODUCT]).withColumn("size", F.size("words"))
    # A name can miss so many of its words in a similar one; one more must hold a shared word.
    leading = F.expr(f"slice(words, 1, size - int(ceil(size * {shared} / {of})) + 1)")
    keyed = known.select("*", F.posexplode(leading).alias("place", "word"))
    side = lambda name: keyed.select("category_name", "unit", "word", F.struct("product_name", "sellers", "price", "words", "size", "place").alias(name))
    a, b = F.col("a"), F.col("b")
    # Names agree in no more words than the shorter rest from the shared word on.
    most = F.least(a["size"] - a["place"], b["size"] - b["place"])
    possible = (a["product_name"] < b["product_name"]) & (most * of >= (a["size"] + b["size"] - most) * shared)
    pairs = side("a").join(side("b"), ["category_name", "unit", "word"]).where(possible)
    both = F.array_intersect(a["words"], b["words"])
    compared = pairs.withColumn("both", both).where(F.col("both")[0] == F.col("word")).withColumn("n", F.size("both"))
    either = a["size"] + b["size"] - F.col("n")
    return compared.where(F.col("n") * of >= either * shared).select(
        "category_name",
        "unit",
        a["product_name"].alias("product_a"),
        b["product_name"].alias("product_b"),
        (F.col("n") / either).alias("similarity"),
        F.size(F.array_intersect(a["sellers"], b["sellers"])).cast("long").alias("n_shared_supermarkets"),
        a["price"].alias("unit_price_a"),
        b["price"].alias("unit_price_b"),
    )
