"""Consecutive identifiers assigned without funnelling rows through one task.

A window ordered over the whole table (``row_number().over(Window.orderBy(...))``)
moves every row into a single partition. Both helpers here number rows globally
while the heavy work stays spread over the cluster:

* ``number_rows_by_key`` - ids grow with an ordering key (e.g. a date) while the
  order inside one key value is free. Each key is split into hash buckets, so even a
  key that holds a third of all rows is numbered by many tasks. Only a small table
  of bucket sizes is summed in order.
* ``number_rows_sorted`` - ids follow a full sort order. The rows are range
  partitioned and sorted by Spark, pinned as a written table, and each
  partition's rows are offset by the sizes of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcart.functions.columns import prefixed_id
from stormcart.session import materialize, require_checkpoint_dir

# Rows per hash bucket when a key value is split: each bucket is numbered by one
# window group (one task). A task gets several buckets; they are small, so that tasks
# get about equally many rows even when a few hundred dates hold all of a large table.
DEFAULT_ROWS_PER_BUCKET = 50_000

#: A row's hash bucket within its key value, and its number within that bucket.
BUCKET, PLACE = "_bucket", "_place"


def in_buckets(df: DataFrame, key: str, hashed: Sequence[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``BUCKET``: each key value is split into ceil(rows / ``rows_per_bucket``) parts by hash."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows")).select(
        F.col(key).alias("_kkey"),
        F.greatest(F.lit(1), F.ceil(F.col("_key_rows") / F.lit(rows_per_bucket))).alias("_nbuckets"),
    )
    # One row per key value: sent to the rows, which stay where they are.
    keyed = df.join(F.broadcast(per_key), F.col(key).eqNullSafe(F.col("_kkey")), "inner")
    return keyed.withColumn(BUCKET, F.pmod(F.xxhash64(*hashed), F.col("_nbuckets"))).drop("_kkey", "_nbuckets")


def with_places(bucketed: DataFrame, key: str, order_by: Sequence[F.Column]) -> DataFrame:
    """Add ``PLACE``, a row's number 1..n within its key value and bucket."""
    return bucketed.withColumn(PLACE, F.row_number().over(Window.partitionBy(key, BUCKET).orderBy(*order_by)))


def number_places(placed: DataFrame, key: str, id_col: str, prefix: str, start: int = 101) -> DataFrame:
    """Turn places within buckets into consecutive ids, as ``number_rows_by_key`` gives them.

    ``placed`` is read twice, so it should be a written table. Only the bucket sizes are summed.
    """
    sizes = placed.groupBy(key, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col(key).asc_nulls_first(), BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(key).alias("_okey"),
        F.col(BUCKET).alias("_obucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col(key).eqNullSafe(F.col("_okey")) & (F.col(BUCKET) == F.col("_obucket"))
    joined = placed.join(F.broadcast(offsets), same, "inner")
    return joined.withColumn(id_col, prefixed_id(prefix, F.col("_offset") + F.col(PLACE), start)).drop(
        BUCKET, PLACE, "_okey", "_obucket", "_offset"
    )


def number_rows_by_key(
    df: DataFrame,
    key: str,
    order_within: Sequence[str],
    id_col: str,
    prefix: str,
    start: int = 101,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``id_col`` = ``prefix`` + (start - 1 + n), n running 1..N with ``key`` ascending.

    Rows with a smaller ``key`` always get smaller numbers. Each key value is split
    into ceil(rows / ``rows_per_bucket``) hash buckets, so a key holding a third of all
    rows is numbered by many tasks. Inside one key value the order is
    ``(bucket, *order_within)``, deterministic as long as ``order_within`` is a total
    order (e.g. every column of a de-duplicated table), so a recomputed partition gets
    the same ids. The rows are shuffled once and written to the session's shared folder;
    only two small tables - rows per key, rows per bucket - are summed.
    """
    order = [F.col(c).asc_nulls_first() for c in order_within]
    placed = with_places(in_buckets(df, key, order_within, rows_per_bucket), key, order)
    return number_places(materialize(placed, "places"), key, id_col, prefix, start)


def number_rows_sorted(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    prefix: str,
    start: int = 101,
) -> DataFrame:
    """Add ``id_col`` numbering rows 1..N in ``order_by`` order (ties in any order).

    The sorted, partition-tagged rows are written once to the session's shared folder,
    so the numbering cannot change if an executor is lost and a partition is
    recomputed.
    """
    require_checkpoint_dir(df.sparkSession)
    cols = list(df.columns)
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    tagged = ordered.select(
        *cols,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = materialize(tagged, "sorted-ids")
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a size known in advance, safe to broadcast.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, prefixed_id(prefix, F.col("_offset") + position + F.lit(1), start))
        .select(*cols, id_col)
    )
