"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in at most r bits agree on at least three of r + 3
equal slices. So each fingerprint goes to one shard for every choice of three slices, named
by the bits in them. A shard's fingerprints form a BK-tree: a node's children are keyed by
their distance to it, and a search follows only the keys within r of its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.components import Sets, connected_components
from stormcart.llm.rows import read_table
from stormcart.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text's lower-cased word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:count].tolist(), ends[size - 1 :].tolist(), strict=True)),
        dtype=np.uint64,
        count=count,
    )
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, count, 1 << 14):
        octets = hashes[k : k + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.fromiter(
                (fingerprint(x.as_py() or b"", shingle_words) for x in texts), dtype=np.uint64, count=len(texts)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "bits"]
            )

    return run


class BKTree:
    """Integers by Hamming distance; a node is [value, {distance: child}]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def near(self, value: int, radius: int) -> list[int]:
        found, todo = [], [self.root] if self.root else []
        while todo:
            here, children = todo.pop()
            far = (here ^ value).bit_count()
            if far <= radius:
                found.append(here)
            todo += [child for key, child in children.items() if abs(key - far) <= radius]
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while True:
            far = (node[0] ^ value).bit_count()
            if far not in node[1]:
                node[1][far] = [value, {}]
                return
            node = node[1][far]


def _search_shards(radius: int):
    """Links within each shard, from rows (shard, bits) in which shards stand together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, sets, waiting = None, BKTree(), Sets(), None
        for batch in batches:
            links = []
            for at, bits in zip(batch.column("shard").to_pylist(), batch.column("bits").to_pylist(), strict=True):
                if at != shard:  # most shards hold one fingerprint and need no tree
                    shard, tree, sets, waiting = at, None, None, bits
                    continue
                if tree is None:
                    tree, sets = BKTree(), Sets()
                    tree.add(waiting & (2**64 - 1))
                value = bits & (2**64 - 1)
                links += [(bits, x - 2**64 if x >> 63 else x) for x in tree.near(value, radius) if sets.join(value, x)]
                tree.add(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], type=pa.int64()) for k in (0, 1)], names=["a", "b"]
            )

    return run


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct fingerprints (column ``bits``) within ``max_bits``."""
    slices = max_bits + 3
    edges = [round(64 * k / slices) for k in range(slices + 1)]
    masks = []
    for chosen in combinations(range(slices), 3):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        masks.append(mask - 2**64 if mask >> 63 else mask)
    shards = F.array(*[F.struct(F.lit(k).alias("slices"), F.col("bits").bitwiseAND(F.lit(m)).alias("value"))
                       for k, m in enumerate(masks)])
    return (
        fingerprints.select("bits", F.explode(shards).alias("in"))
        .select(F.xxhash64("in.slices", "in.value").alias("shard"), "bits")
        .repartition("shard")
        .sortWithinPartitions("shard", "bits")
        .mapInArrow(_search_shards(max_bits), "a long, b long")
    )


def simhash_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of ``max_bits`` or fewer bits.

    Texts are cut into words, ASCII letters lower-cased, and hashed by shingles of
    ``shingle_words`` words, repeats included; a shorter text is one shingle. A null text or
    one without words has fingerprint 0 and is linked like any other.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id in its group; null if the group has no id. Other columns are ignored.
    """
    found = materialize(
        documents.select("doc_id", "text").mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long"),
        "fingerprints",
    )
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct, max_bits)).toDF("bits", "root")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("bits", "component_id")
    return found.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash_groups(read_table(spark, folder, "documents"))
