"""Small helpers that several corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormcart.session import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def row_key(rows: DataFrame, id_column: str, *content: str) -> Column:
    """An integer expression that tells rows apart: the id where every row has its own.

    If ids are missing or repeat, a fingerprint of id and content takes their place, so
    that only rows that are equal in all of them share a key. One small job looks.
    """
    shared = rows.groupBy(id_column).count().where(F.col(id_column).isNull() | (F.col("count") > 1))
    if shared.isEmpty():
        return F.col(id_column).cast("long")
    return F.xxhash64(id_column, *content)


def with_row_numbers(rows: DataFrame, id_column: str, name: str) -> DataFrame:
    """Add a long column that is different in every row: the id, if every row has its own.

    If ids are missing or repeat, the rows are written with numbers. One small job looks.
    """
    shared = rows.groupBy(id_column).count().where(F.col(id_column).isNull() | (F.col("count") > 1))
    if shared.isEmpty():
        return rows.withColumn(name, F.col(id_column).cast("long"))
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()), "numbered")


#: List entries that may be broadcast, at 16 bytes each; more are shuffled.
BROADCAST_ENTRIES = 1 << 20


def join_lists(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Give each row the list ``at`` of its places, from a written table (key, at).

    The texts in ``rows`` need not move while the table has at most BROADCAST_ENTRIES rows.
    Beyond that both sides are shuffled by key.
    """
    lists = places.groupBy("key").agg(F.collect_list("at").alias("at"))
    if places.count() <= BROADCAST_ENTRIES:
        lists = F.broadcast(lists)
    return rows.join(lists, "key", how)


def sample_rows(rows: DataFrame, id_column: str, n: int) -> DataFrame:
    """At most ``n`` rows with distinct ids, the same ones each time: those of the smallest id hashes."""
    ids = rows.select(id_column).distinct().orderBy(F.xxhash64(id_column), id_column).limit(n)
    return rows.join(F.broadcast(ids), id_column)


def without_ids(rows: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """The rows whose id is not in a one-column table; rows without an id stay.

    The ids are broadcast if there are at most BROADCAST_ENTRIES of them, else shuffled.
    """
    ids = materialize(ids.toDF(id_column).distinct(), "ids")
    if ids.count() <= BROADCAST_ENTRIES:
        ids = F.broadcast(ids)
    return rows.join(ids, id_column, "left_anti").select(*rows.columns)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the place of each row from 0 on, in the order of the given columns.

    The sorted rows are written first, so their places stay the same if a task is repeated.
    Rows that are equal in all these columns follow one another in any order.
    """
    sorted_rows = materialize(
        rows.orderBy(*order).select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "sorted"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    begins = sorted_rows.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("least"))
    begins = begins.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("least")).alias("shift"))
    return sorted_rows.join(F.broadcast(begins), "part").withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")
