"""Token sequences in a fixed random order, as records of one size.

Documents are tokenised and cut into sequences. A keyed Feistel network permutes the numbers
of all sequences: it maps a slightly larger range onto itself, and numbers that land outside
the wanted range are sent through it again (cycle walking). So each sequence gets a slot of
its own, and the same key gives the same order again, however the documents are stored: they
are numbered by id and content. Each slice of slots is one partition, written in order:
readers go through files one after another and resume at any slot.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormcart.llm import record_files
from stormcart.llm.rows import BROADCAST_ENTRIES, read_table, tokenizer_file
from stormcart.llm.text import mix
from stormcart.session import materialize

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256

#: Tokens of a sequence, of two bytes each.
SEQUENCE = 512

#: Sequences of a shard.
SHARD = 8192

KEY = 20240607
FEISTEL_ROUNDS = 6


class Tokenizer:
    """Byte-level BPE, giving two bytes for each token id."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        return np.array(self.coder.encode_ordinary(text), dtype="<u2").tobytes()


@lru_cache(maxsize=1)
def tokenizer_of(ranks: bytes) -> Tokenizer:
    """A vocabulary's tokenizer, which a Python worker keeps from task to task."""
    return Tokenizer(ranks)


def _sequences(ranks: bytes, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, row, stride = tokenizer_of(ranks), TaskContext.get().partitionId() << 33, 2 * length
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                some, counts, sizes, records = batch.slice(k, 200), [], [], []
                for text in some.column("text").to_pylist():
                    tokens = tokenizer.encode(text or "") + END_OF_TEXT.to_bytes(2, "little")
                    cut = [tokens[at : at + stride] for at in range(0, len(tokens), stride)]
                    counts.append(len(cut))
                    sizes += [len(x) // 2 for x in cut]
                    records += [x.ljust(stride, b"\0") for x in cut]
                repeated = np.repeat(np.arange(some.num_rows), counts)
                parts = np.arange(len(records)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id").take(pa.array(repeated)), some.column("content").take(pa.array(repeated)),
                        pa.array(row + repeated), pa.array(np.repeat(counts, counts).astype(np.int32)),
                        pa.array(parts.astype(np.int32)), pa.array(sizes, type=pa.int32()), pa.array(records, type=pa.binary()),
                    ],
                    names=["doc_id", "content", "row", "parts", "part", "n_tokens", "tokens"],
                )
                row += some.num_rows

    return run


def _beginnings(sequences: DataFrame) -> DataFrame:
    """The number of each document's first sequence, in order of id and content (row, begin).

    Only a few numbers per document are sorted. They are written in that order, so that a
    repeated task finds the same places.
    """
    documents = sequences.where("part = 0").select("row", "doc_id", "content", "parts").orderBy("doc_id", "content", "row")
    ordered = materialize(documents.select("row", "parts", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("at")), "documents")
    pieces = ordered.groupBy("piece").agg(F.sum("parts").alias("n"))
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    pieces = pieces.select("piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    earlier = F.sum("parts").over(Window.partitionBy("piece").orderBy("at")) - F.col("parts")
    return ordered.join(F.broadcast(pieces), "piece").select("row", (F.col("shift") + earlier).alias("begin"))


def permuted(numbers: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """Where a keyed permutation of 0 to count - 1 sends the given numbers."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) + np.uint64(key))
    found = numbers.astype(np.uint64)
    walking = np.arange(len(found))
    while len(walking):
        left, right = found[walking] >> half, found[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        found[walking] = left << half | right
        walking = walking[found[walking] >= count]
    return found.astype(np.int64)


def in_training_order(documents: DataFrame, ranks_file: str, length: int = SEQUENCE, shard: int = SHARD, key: int = KEY) -> DataFrame:
    """Tokenise all documents and put their sequences into a random order that ``key`` fixes.

    Each text, whole, becomes its token ids and the end-of-text id, cut into sequences of
    ``length``; the last is filled up with zeros. A null or empty text is the end-of-text id
    alone. Repeated rows are sequences of their own.

    The order depends on the documents and the key alone, not on files or partitions.

    Returns one row per sequence: slot (0 to the number of sequences - 1, each once), shard
    and offset (the file of ``shard`` records, as ``write_shards`` writes it, and the record's
    first byte there), doc_id, part (the sequence's place in its document), n_tokens and
    tokens (ids of two bytes, the lower first; all records have one size). Partitions hold
    slices of slots in order.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    rows = materialize(
        documents.select("doc_id", "text", F.xxhash64("text").alias("content")).mapInArrow(
            _sequences(ranks, length), "doc_id long, content long, row long, parts int, part int, n_tokens int, tokens binary"
        ),
        "sequences",
    )
    begins = materialize(_beginnings(rows), "beginnings")
    if begins.count() <= BROADCAST_ENTRIES:  # else the sequences are shuffled to them
        begins = F.broadcast(begins)
    count = rows.count()
    shards = max(1, -(-count // shard))

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, key))

    placed = rows.join(begins, "row").withColumn("slot", slot(F.col("begin") + F.col("part")))
    return (
        placed.select(
            "slot",
            F.floor(F.col("slot") / shard).alias("shard"),
            (F.col("slot") % shard * 2 * length).alias("offset"),
            "doc_id", "part", "n_tokens", "tokens",
        )
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("slot")
    )


def write_shards(sequences: DataFrame, path: str) -> None:
    """Write the records of sequences in training order, one after another, a file for each shard.

    A file holds token ids and nothing else. The last sequence of a document ends with the
    end-of-text id, and zeros fill it up.
    """
    record_files.write(sequences.select(F.col("slot").alias("number"), F.col("tokens").alias("record")), path)


def read_from(spark: SparkSession, path: str, slot: int = 0, length: int = SEQUENCE) -> DataFrame:
    """The written sequences (slot, tokens) from a slot on; nothing that lies before it is read."""
    found = record_files.read(spark, path, 2 * length, slot)
    return found.select(F.col("number").alias("slot"), F.col("record").alias("tokens")).sort("slot")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in training order."""
    return in_training_order(read_table(spark, folder, "documents"), tokenizer_file(RANKS))
