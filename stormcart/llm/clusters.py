"""Exact k-means on embeddings, with zone maps along a Hilbert curve.

Vectors are sorted along the curve and cut into blocks of neighbours, each with its box: the
least and greatest value of every component. Distances between a box and the centroids tell
which centroids can be nearest to any vector of the block, and only those are compared.

All numbers are integers, so results do not depend on how rows are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.rows import read_table
from stormcart.llm.runs import matrix, runs
from stormcart.session import materialize

COMPONENTS = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3

#: Vectors of one block.
BLOCK = 512

#: The curve runs through this many sums of components, each cut into 2**CURVE_BITS steps.
CURVE_AXES = 8
CURVE_BITS = 7

#: Components below this in size are compared in double precision, which is exact for them.
EXACT = 1 << 21


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates below 2**bits (one a row)."""
    axes = list(cells.T.astype(np.int64))
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            turned = axis >> bit & 1 == 1
            swapped = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[k] = axis ^ swapped
            axes[0] = axes[0] ^ np.where(turned, low, swapped)
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flips = np.zeros(len(cells), dtype=np.int64)
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    found = np.zeros(len(cells), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            found = found << 1 | (axis ^ flips) >> bit & 1
    return found


def _curve_places(low: list[float], high: list[float]):
    """Add to each vector its place on the curve, which spans the box of all vectors."""
    low, width = np.array(low), np.maximum(np.array(high) - np.array(low), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.add.reduceat((matrix(pa.chunked_array([batch.column("vector")])) - low) / width, range(0, COMPONENTS, COMPONENTS // CURVE_AXES), axis=1)
            spread = (sums * CURVE_AXES / COMPONENTS - 0.5) * 2 + 0.5  # sums of many components lie near the middle
            cells = np.clip(spread * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_index(cells, CURVE_BITS))], names=["vec_id", "vector", "place"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted vectors into blocks; the first row of each has its box."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for begun in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(begun, BLOCK)
            vectors = matrix(pa.chunked_array([rows.column("vector")]))
            box = [pa.array([x.tolist(), *[None] * (len(rows) - 1)], type=pa.list_(pa.float64())) for x in (vectors.min(axis=0), vectors.max(axis=0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), number)), rows.column("vec_id"), rows.column("vector"), *box],
                names=["block", "vec_id", "vector", "low", "high"],
            )
            number += 1


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector within the box."""
    least = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
    most = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(axis=1)
    return np.flatnonzero(least <= most.min() * (1 + 1e-9))


def _nearest(table: pa.Table, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of one block, and the number and squared distance of each one's centroid."""
    vectors = matrix(table.column("vector"))
    low, high = (table.column(x)[0].as_py() for x in ("low", "high"))
    # Part of a block that was split between tasks has no box: all centroids are possible.
    chosen = np.arange(len(centroids)) if low is None else possible_centroids(np.array(low), np.array(high), centroids)
    compared = centroids[chosen]
    if max(np.abs(vectors).max(), np.abs(centroids).max()) < EXACT:
        distances = (vectors**2).sum(axis=1)[:, None] - 2 * (vectors @ compared.T) + (compared**2).sum(axis=1)
    else:
        whole = np.vectorize(int, otypes=[object])
        distances = ((whole(vectors)[:, None, :] - whole(compared)[None, :, :]) ** 2).sum(axis=2)
    best = distances.argmin(axis=1)
    return vectors, chosen[best], distances[np.arange(len(best)), best]


def _sums(centroids: np.ndarray):
    """Count and componentwise sums of each cluster's vectors, one row a cluster and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [0] * len(centroids)
        sums = np.zeros(centroids.shape, dtype=object)
        for table in runs(batches, "block"):
            vectors, cluster, _ = _nearest(table, centroids)
            for k in np.unique(cluster).tolist():
                own = vectors[cluster == k]
                counts[k] += len(own)
                sums[k] += [int(x) for x in own.sum(axis=0)] if np.abs(own).max() < EXACT else [sum(map(int, x)) for x in own.T]
        used = [k for k, n in enumerate(counts) if n]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, type=pa.int64()), pa.array([counts[k] for k in used], type=pa.int64()), pa.array([[str(x) for x in sums[k]] for k in used], type=pa.list_(pa.string()))],
            names=["cluster", "n", "sums"],
        )

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "block"):
            _, cluster, distance = _nearest(table, centroids)
            yield pa.RecordBatch.from_arrays(
                [table.column("vec_id").combine_chunks(), pa.array(cluster.astype(np.int32)), pa.array([int(x) for x in distance], type=pa.int64())],
                names=["vec_id", "cluster", "distance"],
            )

    return run


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean; empty ones stay."""
    summed = (
        blocks.mapInArrow(_sums(centroids), "cluster long, n long, sums array<string>")
        .select("cluster", "n", F.posexplode("sums").alias("component", "total"))
        .groupBy("cluster", "component")
        .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    )
    moved = centroids.copy()
    for row in summed.collect():  # one row for each component of each centroid
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def cluster_vectors(embeddings: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """Group vectors around ``centroids`` centres by ``rounds`` rounds of k-means.

    Vectors need exactly 64 components, none null or non-finite; others are left out. Each
    component x becomes floor(64 x). The first centroids are the vectors whose ids have the
    smallest hashes; with fewer vectors there are fewer centroids. Of equally near centroids the
    first counts. Repeated rows are vectors of their own, and rows without vec_id come last when
    centroids are chosen. Components are exact up to 2**53 / 64 in size, and squared distances
    must fit a long.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all), and centroid_sha256 (of the final centroid's components,
    joined by commas). Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = F.coalesce((F.size(vector) == COMPONENTS) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    kept = embeddings.where(whole).select("vec_id", F.transform(vector, lambda x: F.floor(x * SCALE).cast("double")).alias("vector"))
    kept = materialize(kept, "vectors")
    name = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(name.asc_nulls_last(), "vector").limit(centroids).select("vector").collect()
    if not first:
        return kept.selectExpr(
            "vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256"
        )
    centers = np.array([r.vector for r in first], dtype=np.float64)
    spread = kept.select(*(F.struct(F.min(F.col("vector")[k]).alias("low"), F.max(F.col("vector")[k]).alias("high")) for k in range(COMPONENTS))).first()
    placed = kept.mapInArrow(_curve_places([x.low for x in spread], [x.high for x in spread]), "vec_id long, vector array<double>, place long")
    blocks = materialize(
        materialize(placed, "placed-vectors")
        .repartitionByRange("place", "vec_id")
        .sortWithinPartitions("place", "vec_id")
        .select("vec_id", "vector")
        .mapInArrow(_blocks, "block long, vec_id long, vector array<double>, low array<double>, high array<double>"),
        "zones",
    )
    for _ in range(rounds):
        centers = _moved(blocks, centers)
    assigned = materialize(blocks.mapInArrow(_assign(centers), "vec_id long, cluster int, distance long"), "assigned")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [(k, inertia[k], sum(inertia.values()), sha256(",".join(str(int(x)) for x in centers[k]).encode()).hexdigest()) for k in inertia]
    clusters = embeddings.sparkSession.createDataFrame(names, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its cluster."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
