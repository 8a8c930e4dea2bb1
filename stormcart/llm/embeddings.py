"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector to 64 bits, one for the side of each of 64 random planes on
which it lies, sorts the vectors by those bits and compares each with the ones just before
it. Near vectors share long beginnings of their codes in most passes. Equal vectors are
handled as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.components import connected_components, first_reachable
from stormcart.llm.rows import read_table
from stormcart.llm.runs import matrix, runs
from stormcart.session import materialize

COSINE = 0.98
PASSES = 16

#: Vectors before it in the sorted order with which each one is compared.
NEIGHBOURS = 256

#: Vectors of one group whose links are counted within one task.
PART = 1000


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codes(passes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                vectors = _directions(matrix(pa.chunked_array([rows.column("embedding")])))
                vectors -= matrix(pa.chunked_array([rows.column("middle")]))
                rows = rows.drop_columns(["middle"])
                for turn in range(passes):
                    planes = np.random.default_rng([turn, size]).standard_normal((size, 64))
                    code = np.packbits(vectors @ planes > 0, axis=1).view(">u8")[:, 0]
                    name = pa.array(np.full(len(rows), turn * (1 << 32) + size))
                    yield pa.RecordBatch.from_arrays(
                        [name, *rows.columns, pa.array((code ^ np.uint64(1 << 63)).astype(np.uint64).view(np.int64))],
                        names=["pass", *rows.schema.names, "code"],
                    )

    return run


def _neighbours(cosine: float, width: int):
    """Links that connect near vectors, from rows sorted by (pass, label, code)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, vectors = None, np.empty(0, dtype=np.int64), np.empty((0, 0))
        for batch in batches:
            keys = np.stack([batch.column("pass").to_numpy(), batch.column("label").to_numpy()], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for part in np.split(np.arange(len(keys)), cuts):
                for k in range(0, len(part), 2 * width):
                    rows = batch.slice(int(part[k]), len(part[k : k + 2 * width]))
                    here = tuple(keys[part[0]])
                    new = _directions(matrix(pa.chunked_array([rows.column("embedding")])))
                    new_ids = rows.column("vec_id").to_numpy()
                    if here == place:
                        ids, vectors = np.concatenate([ids, new_ids]), np.concatenate([vectors, new])
                    else:
                        place, ids, vectors = here, new_ids, new
                    first = first_reachable(vectors @ vectors.T >= cosine)
                    linked = first != np.arange(len(first))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first[linked]])], names=["a", "b"])
                    ids, vectors = ids[-width:], vectors[-width:]

    return run


def _count(cosine: float):
    """Vectors linked to each, within the two parts of a group that meet in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "task"):
            part, copies = table.column("part").to_numpy(), table.column("copies").to_numpy()
            vectors = _directions(matrix(table.column("embedding")))
            near = vectors @ vectors.T >= cosine
            np.fill_diagonal(near, False)
            if part.min() != part.max():
                near &= part[:, None] != part[None, :]
            yield pa.RecordBatch.from_arrays(
                [table.column("vec_id").combine_chunks(), pa.array(near.astype(np.float64) @ copies).cast(pa.int64())],
                names=["vec_id", "links"],
            )

    return run


def _with_middle(vectors: DataFrame) -> DataFrame:
    """Add the mean direction of all vectors with the same label and length.

    Planes through it tell vectors apart that all point much the same way.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    group = ("label", "size")
    sized = vectors.withColumn("size", F.size("embedding"))
    means = (
        sized.select(*group, norm.alias("norm"), F.posexplode("embedding").alias("place", "x"))
        .groupBy(*group, "place")
        .agg(F.coalesce(F.avg(F.try_divide("x", "norm")), F.lit(0.0)).alias("x"))
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list(F.struct("place", "x"))).alias("means"))
    )
    middle = materialize(means.select(*group, F.col("means.x").alias("middle")), "middles")
    return sized.join(middle, list(group)).drop("size")


def link_embeddings(embeddings: DataFrame, cosine: float = COSINE, passes: int = PASSES) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, and group them.

    Vectors that are null, all zero, or hold a null or non-finite number link with nothing,
    and neither do rows without a label or vec_id. Vectors of different lengths don't link.
    The passes may miss a link between groups; within the groups found, links are counted
    exactly. Repeated rows are copies that link with each other.

    Returns one row per input row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id that links reach, its own included) and kept (whether it
    is that vector). Other columns are ignored.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & ~F.exists("embedding", odd) & F.exists("embedding", lambda x: x != 0)
    )
    kinds = materialize(
        rows.where(F.coalesce(usable, F.lit(False)))
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "vectors",
    )
    links = (
        _with_middle(kinds.select(F.col("label").cast("long").alias("label"), "vec_id", "embedding"))
        .mapInArrow(_codes(passes), "pass long, label long, vec_id long, embedding array<double>, code long")
        .repartitionByRange("pass", "label", "code", "vec_id")
        .sortWithinPartitions("pass", "label", "code", "vec_id")
        .mapInArrow(_neighbours(cosine, NEIGHBOURS), "a long, b long")
    )
    groups = connected_components(links).toDF("vec_id", "component_id")
    grouped = groups.union(groups.select("component_id", "component_id").distinct())
    sizes = grouped.groupBy("component_id").agg(F.ceil(F.count("*") / PART).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), "parts")
    counts = (
        kinds.join(grouped.join(sizes, "component_id"), "vec_id")
        .select("component_id", "vec_id", "embedding", "copies", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("component_id", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "vec_id", "embedding", "copies", "part")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_count(cosine), "vec_id long, links long")
        .groupBy("vec_id")
        .agg(F.sum("links").alias("links"))
    )
    known = (
        kinds.join(grouped, "vec_id", "left").join(counts, "vec_id", "left")
        .select(
            F.col("label").alias("its_label"),
            F.col("embedding").alias("its_embedding"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    same = (F.col("label") == F.col("its_label")) & (F.col("embedding") == F.col("its_embedding")) & F.col("vec_id").isNotNull()
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links, its group and whether it stays."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
