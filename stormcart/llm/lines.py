"""Removal of repeated and nearly repeated lines, by MinHash.

Lines are compared as sets of character shingles. MinHash bands name the lines that may be
alike; only their texts are fetched, and exact Jaccard similarity decides. Similar lines are
joined to groups, and of each group one line of the whole corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormcart.llm.components import connected_components, first_reachable
from stormcart.llm.rows import join_lists, read_table, row_key
from stormcart.llm.shingles import min_hashes, shared_shingles, shingle_hashes
from stormcart.llm.text import SpanHasher, blocks, mix
from stormcart.session import materialize

SIMILARITY = 0.8
SHINGLE_CHARS = 7
BANDS = 8
BAND_ROWS = 4

#: Lines of one bucket that are compared within one task.
BUCKET_LINES = 1000

_NEWLINE = 10
_SPACES = np.array([9, 11, 12, 13, 32], dtype=np.uint32)


def _cut(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts, and of each line that is not blank: start, size, text, number."""
    texts = ["" if x is None else x for x in column.to_pylist()]
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.flatnonzero(codes == _NEWLINE)
    starts = np.concatenate([[0], ends[:-1] + 1])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.searchsorted(begins, starts, side="right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, begins)[text]
    marks = np.concatenate([[0], np.cumsum(~np.isin(codes, _SPACES) & (codes != _NEWLINE))])
    filled = marks[ends] > marks[starts]
    return codes, starts[filled], (ends - starts)[filled], text[filled], number[filled]


def _names(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return SpanHasher(codes.astype(np.uint64) + np.uint64(1)).spans(starts, starts + sizes).view(np.int64)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All lines with their places. Of copies within a block, only the first has band values."""
    for batch in blocks(batches):
        codes, starts, sizes, text, number = _cut(batch.column("text"))
        names = _names(codes, starts, sizes)
        first = np.sort(np.unique(names, return_index=True)[1])
        copy = np.ones(len(names), dtype=bool)
        copy[first] = False
        hashes, counts = shingle_hashes(codes, starts[first], sizes[first], SHINGLE_CHARS)
        signature = min_hashes((hashes >> np.uint64(32)).astype(np.uint32), counts, BANDS * BAND_ROWS)
        bands = []
        for band in range(BANDS):
            name = np.full(len(first), band, dtype=np.uint64)
            for k in range(BAND_ROWS):
                name = mix(name * np.uint64(31) + signature[band * BAND_ROWS + k])
            values = np.zeros(len(names), dtype=np.int64)
            values[first] = name.view(np.int64)
            bands.append(pa.array(values, mask=copy))
        own = (pa.array(batch.column(x)).take(pa.array(text)) for x in ("doc_id", "key"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), *own, pa.array(number), *bands],
            names=["line", "doc_id", "key", "at", *(f"band{k}" for k in range(BANDS))],
        )


def _chosen_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines whose numbers are listed, with their names."""
    for batch in blocks(batches):
        lines = [
            text.split("\n")[k]
            for text, at in zip(batch.column("text").to_pylist(), batch.column("at").to_pylist(), strict=True)
            for k in at or ()
        ]
        sizes = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
        codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        names = _names(codes, np.cumsum(sizes) - sizes, sizes)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(lines, type=pa.string())], names=["line", "words"])


def shingles(line: str) -> set[str]:
    return {line[k : k + SHINGLE_CHARS] for k in range(max(1, len(line) - SHINGLE_CHARS + 1))}


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar lines of each bucket.

    The rows (bucket, line, words) of a bucket stand together, and it has each line once.
    """
    bucket, lines, hashes, counts = None, [], [], []

    def links() -> pa.RecordBatch:
        names = np.array(lines, dtype=np.int64)
        first = np.empty(0, dtype=np.int64)
        if len(lines) > 1:
            shared, sizes = shared_shingles(np.concatenate(hashes), np.array(counts))
            first = first_reachable(shared >= SIMILARITY * (sizes[:, None] + sizes - shared))
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[first[linked]])], names=["a", "b"])

    for batch in blocks(batches, "words"):
        texts = batch.column("words").to_pylist()
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        found, its = shingle_hashes(codes, np.cumsum(sizes) - sizes, sizes, SHINGLE_CHARS)
        own = np.split(found, np.cumsum(its)[:-1])
        for at, line, values in zip(batch.column("bucket").to_pylist(), batch.column("line").to_pylist(), own, strict=True):
            if at != bucket:
                yield links()
                bucket, lines, hashes, counts = at, [], [], []
            lines.append(line)
            hashes.append(values)
            counts.append(len(values))
    yield links()


def _similar_lines(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links that connect all similar lines which share a band."""
    members = distinct.select("line", F.explode(F.array(*[f"band{k}" for k in range(BANDS)])).alias("bucket")).repartition("bucket")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("line")).alias("content")).where("n > 1")
    members = materialize(members.join(sizes, "bucket"), "shared-bands")
    # Alike lines meet in several bands; buckets of the same lines are compared once.
    chosen = members.groupBy("n", "content").agg(F.min("bucket").alias("bucket")).select("bucket")
    members = members.join(chosen, "bucket", "left_semi").drop("content")
    places = distinct.join(members.select("line").distinct(), "line", "left_semi").select("first.key", "first.at")
    texts = join_lists(rows, materialize(places, "places"), "inner").mapInArrow(_chosen_texts, "line long, words string")
    # A bucket of many lines is cut into parts, and every two parts meet in one task.
    parts = F.ceil(F.col("n") / BUCKET_LINES)
    part = F.pmod("line", parts)
    return (
        members.select("line", "bucket", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("line", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))
        .join(texts, "line")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "line")
        .mapInArrow(_compare, "a long, b long")
    )


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())]))
def _without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without the lines whose numbers are listed, and how many those are."""
    shorter, removed = [], []
    for text, at in zip(texts, places, strict=True):
        text, gone = text.as_py(), set(at.as_py() or ())
        shorter.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone) if gone else text)
        removed.append(len(gone))
    return pa.StructArray.from_arrays([pa.array(shorter, type=pa.string()), pa.array(removed, type=pa.int64())], names=["text", "n_removed"])


def remove_similar_lines(documents: DataFrame) -> DataFrame:
    """Keep one line of every group of equal or similar lines of the corpus.

    Lines are parts of a text between newlines; blank ones are left alone. Two lines are
    similar if their sets of 7-character shingles have a Jaccard similarity of 0.8 or more
    (a shorter line is one shingle), and groups are linked by steps of similar lines. Of a
    group the first line stays, by doc_id (null last), then by a hash of the text where ids
    repeat, then by place in the text.

    Returns all input rows and columns, with texts that lack the removed lines, and after
    them n_removed. A null text stays null. Rows repeated in full lose the same lines, as one
    document would.
    """
    key = row_key(documents, "doc_id", "text")
    others = F.struct(*[F.col(f"`{x}`") for x in documents.columns if x != "text"])
    rows = documents.select(others.alias("others"), "text", key.alias("key"))
    bands = [f"band{k}" for k in range(BANDS)]
    lines = materialize(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key")).mapInArrow(
            _line_rows, "line long, doc_id long, key long, at long, " + ", ".join(f"{x} long" for x in bands)
        ),
        "lines",
    )
    # Copies are counted by line before groups are formed, so that a very common line is one row.
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "at")
    distinct = materialize(
        lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"), *(F.max(x).alias(x) for x in bands)), "distinct-lines"
    )
    groups = connected_components(_similar_lines(rows.select("key", "text"), distinct)).toDF("line", "group")
    groups = groups.union(groups.select("group", "group").distinct())
    repeated = materialize(
        distinct.select("line", "first", "n").join(groups, "line", "left").where("n > 1 or group is not null").withColumn("group", F.coalesce("group", "line")),
        "repeated-lines",
    )
    first = materialize(repeated.groupBy("group").agg(F.min("first").alias("first")), "first-lines")
    kept = repeated.select("line", "group").join(first, "group").select("line", "first.key", "first.at").toDF("line", "first_key", "first_at")
    removed = lines.select("line", "key", "at").join(kept, "line").where("key != first_key or at != first_at").select("key", "at")
    shorter = join_lists(rows, materialize(removed.distinct(), "removed"), "left").select("others", _without_lines("text", "at").alias("shorter"))
    columns = [F.col("shorter.text") if x == "text" else F.col(f"others.`{x}`") for x in documents.columns]
    return shorter.select(*columns, "shorter.n_removed")


def documents_without_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return remove_similar_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
