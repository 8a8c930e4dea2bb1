"""Finding benchmark items in a corpus by latent semantic retrieval.

Texts are compared as weighted vectors over the words of the benchmark; a word's weight comes
from all corpus documents. A randomised singular value decomposition of the items' matrix,
summed up over Spark tasks, gives the latent directions. Every document is cut into short
pieces, and in the latent space each stretch of them shows how much of every item it holds,
whatever other words stand there. Stretches that hold as much as the lightest copy or
paraphrase would are candidates. For these the longest common subsequence of words decides,
with the item's last sentence (its answer) for paraphrases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.rows import read_table
from stormcart.llm.text import SpanHasher, blocks, find_words

#: Words of a piece; the stretches that are searched begin with one.
STRIDE = 16

#: Share of an item's words, in order, that make a copy; and a paraphrase that has the answer.
COPIED = 0.8
PARAPHRASED = 0.6

#: Items that are searched for at once.
BLOCK_ITEMS = 500

#: Room for rounding errors in what a stretch holds of an item.
ROUNDING = 1e-3

#: So many of the commonest words are counted by piece, which is faster than adding each up.
COMMON = 256

#: Buckets of word hashes in which documents are counted.
BUCKETS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ASCII letters lower-cased, and the first word of each text."""
    words = find_words(column)
    return SpanHasher(_LOWER[words.data] + np.uint64(3)).spans(words.starts, words.ends), words.first


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's documents each bucket occurs."""
    counts, documents = np.zeros(BUCKETS, dtype=np.int64), 0
    for batch in blocks(batches):
        hashes, first = _tokens(batch.column("text"))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
        seen = np.unique(text * np.uint64(BUCKETS) + hashes % np.uint64(BUCKETS))
        counts += np.bincount((seen % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        documents += batch.num_rows
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1)), pa.array(np.append(counts[used], documents))], names=["bucket", "documents"]
    )


def word_weights(documents: DataFrame) -> np.ndarray:
    """A positive weight for every hash bucket, the higher the fewer documents have it."""
    counts = documents.select("text").mapInArrow(_document_counts, "bucket long, documents long")
    found = counts.groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow()
    bucket, n = found.column("bucket").to_numpy(), found.column("documents").to_numpy()
    total = int(n[bucket < 0].sum())
    weights = np.full(BUCKETS, np.log(total + 2.0), dtype=np.float32)
    weights[bucket[bucket >= 0]] = np.log(1.0 + (total + 1.0) / n[bucket >= 0])
    return weights**1.5  # fewer stretches without a copy are compared than with the logarithm itself


def _item_rows(vocabulary: np.ndarray, weights: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The weights of each text's distinct words, as a dense matrix over the vocabulary."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = np.zeros((len(first) - 1, len(vocabulary)), dtype=np.float32)
    found[text, np.searchsorted(vocabulary, hashes)] = weights[(hashes % np.uint64(BUCKETS)).astype(np.int64)]
    return found


def latent_directions(items: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """The leading right singular vectors of the items' matrix, by random projections.

    Each task adds up A'(A X) over its rows for a block X of directions. Two such rounds turn
    random directions into the leading ones. With as many directions as items, the items lose
    nothing in the latent space.
    """
    size = min(count, len(vocabulary))
    block = np.random.default_rng(9).standard_normal((len(vocabulary), size))

    for _ in range(2):
        block = np.linalg.qr(block)[0]

        def multiply(batches: Iterator[pa.RecordBatch], block: np.ndarray = block) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                rows = _item_rows(vocabulary, weights, *_tokens(batch.column("text")))
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                total += rows.T @ (rows @ block)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], type=pa.binary())], names=["part"])

        parts = items.select("text").coalesce(8).mapInArrow(multiply, "part binary").toLocalIterator()
        block = sum(np.frombuffer(x.part).reshape(block.shape) for x in parts)
    return np.linalg.qr(block)[0].astype(np.float32)


def common_subsequence(positions: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item and some words.

    ``positions`` has, for each word of the item, the bits of its places among ``size``.
    """
    full = (1 << size) - 1
    row = full
    for match in filter(None, map(positions.get, words)):
        both = row & match
        row = (row + both | row - both) & full
    return size - row.bit_count()


@dataclass
class Item:
    """A benchmark text as word hashes, with the places of each and its last sentence."""

    id: int
    words: list[int]
    positions: dict[int, int]
    answer: list[int]

    @staticmethod
    def of(id: int, text: str, words: list[int]) -> Item:
        positions: dict[int, int] = {}
        for k, word in enumerate(words):
            positions[word] = positions.get(word, 0) | 1 << k
        ends = [k + 1 for k, x in enumerate(text.encode().split()[:-1]) if x[-1:] in b".?!:"]
        return Item(id, words, positions, words[ends[-1] if ends else 0 :])

    @property
    def reach(self) -> int:
        """Words of a document among which the item's words may be spread."""
        return 32 + 5 * len(self.words) // 2

    def found_in(self, words: list[int]) -> float:
        """The share of the item found in order, 0 if it is neither a copy nor a paraphrase."""
        present = sum(self.positions[x].bit_count() for x in self.positions.keys() & set(words))
        if present / len(self.words) < PARAPHRASED:
            return 0.0
        share = common_subsequence(self.positions, len(self.words), words) / len(self.words)
        if share >= COPIED or share >= PARAPHRASED and self._answered(words):
            return share
        return 0.0

    def least_weight(self, weights: np.ndarray) -> float:
        """No words in which the item is found have a smaller sum of squared weights."""
        squares = lambda words: weights[np.array(words, dtype=np.uint64) % np.uint64(BUCKETS)].astype(np.float64) ** 2
        lightest = np.append(0, np.cumsum(np.sort(squares(self.words))))
        copied, paraphrased = (math.ceil(share * len(self.words) - 1e-9) for share in (COPIED, PARAPHRASED))
        answered = squares(self.answer).sum() + lightest[max(paraphrased - len(self.answer), 0)]
        return min(lightest[copied], answered)

    def _answered(self, words: list[int]) -> bool:
        n = len(self.answer)
        return any(words[k : k + n] == self.answer for k in range(len(words) - n + 1))


def _search(items: list[Item], vocabulary: np.ndarray, weights: np.ndarray, directions: np.ndarray, latent: np.ndarray):
    """Items in each document, from stretches that hold enough of them in the latent space."""
    in_items = np.zeros(BUCKETS, dtype=bool)
    in_items[(vocabulary % np.uint64(BUCKETS)).astype(np.int64)] = True
    weight = weights[(vocabulary % np.uint64(BUCKETS)).astype(np.int64)]
    weighted = directions * weight[:, None]
    common = np.argsort(weight, kind="stable")[:COMMON]
    rank = np.full(len(vocabulary), -1)
    rank[common] = np.arange(len(common))
    # Of each item, a stretch holds 1 or more if it can be found there.
    latent = latent / np.array([x.least_weight(weights) for x in items], dtype=np.float32)[:, None]
    # So many pieces cover any stretch of an item's reach, wherever it begins in the first.
    reach = np.array([-(-(x.reach - 1) // STRIDE) + 1 for x in items])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            hashes, first = _tokens(batch.column("text"))
            ids, best = batch.column("doc_id").to_pylist(), {}
            counts = np.diff(first)
            pieces = -(-counts // STRIDE)
            piece_text = np.repeat(np.arange(len(counts)), pieces)
            text_end = np.cumsum(pieces)
            starts = first[piece_text] + STRIDE * (np.arange(len(piece_text)) - (text_end - pieces)[piece_text])
            known = np.flatnonzero(in_items[(hashes % np.uint64(BUCKETS)).astype(np.int64)])
            row = np.minimum(np.searchsorted(vocabulary, hashes[known]), len(vocabulary) - 1)
            same = vocabulary[row] == hashes[known]
            known, row = known[same], row[same]
            own = np.searchsorted(starts, known, side="right") - 1
            often = rank[row] >= 0
            if len(known):
                cells = own[often] * len(common) + rank[row[often]]
                table = np.bincount(cells, minlength=len(starts) * len(common)).reshape(len(starts), len(common))
                sums = table.astype(np.float32) @ weighted[common]
                own, row = own[~often], row[~often]
                cuts = np.flatnonzero(np.diff(own, prepend=-1))
                if len(cuts):
                    sums[own[cuts]] += np.add.reduceat(weighted[row], cuts, axis=0)
                held = np.zeros((len(items), len(starts) + 1))
                np.cumsum(latent @ sums.T, axis=1, dtype=np.float64, out=held[:, 1:])
                for size in np.unique(reach):
                    chosen = np.flatnonzero(reach == size)
                    stop = np.minimum(np.arange(len(starts)) + size, text_end[piece_text])
                    near = held[chosen][:, stop] - held[chosen, :-1] >= 1 - ROUNDING
                    for k, piece in np.argwhere(near).tolist():
                        text, item = int(piece_text[piece]), int(chosen[k])
                        if best.get((text, item), 0) < 1:
                            words = hashes[starts[piece] : min(first[text + 1], starts[piece] + size * STRIDE)].tolist()
                            share = items[item].found_in(words)
                            if share:
                                best[text, item] = max(share, best.get((text, item), 0))
            found = [(ids[text], items[item].id, share) for (text, item), share in best.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], type=t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                names=["doc_id", "item_id", "share"],
            )

    return run


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find documents that hold benchmark items, copied or paraphrased.

    An item is found if 0.8 of its words stand in order within a stretch of a document, or
    0.6 of them along with the whole last sentence. ASCII letters are compared in lower case.
    Null texts, items without words or id, and documents without id are passed over.
    Repeated rows are searched alike. Benchmarks of more than 500 items are searched for in
    several passes over the documents.

    Returns one row per document and item found: doc_id, item_id and share, the part of the
    item's words that stand in order.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    chosen = benchmark.select("item_id", "text").where("item_id is not null and text rlike '[^ \\t-\\r]'").distinct()
    weights, found = None, spark.range(0).selectExpr("id as doc_id", "id as item_id", "0D as share")
    ids = [x.item_id for x in chosen.select("item_id").distinct().sort("item_id").toLocalIterator()]
    for k in range(0, len(ids), BLOCK_ITEMS):
        weights = word_weights(rows) if weights is None else weights
        part = chosen.where(F.col("item_id").between(ids[k], ids[min(k + BLOCK_ITEMS, len(ids)) - 1]))
        table = part.sort("item_id", "text").toArrow()
        texts = table.column("text").combine_chunks()
        hashes, first = _tokens(texts)
        vocabulary = np.unique(hashes)
        items = [
            Item.of(i, t, hashes[a:b].tolist())
            for i, t, a, b in zip(table.column("item_id").to_pylist(), texts.to_pylist(), first[:-1], first[1:], strict=True)
        ]
        directions = latent_directions(part, vocabulary, weights, len(items))
        latent = _item_rows(vocabulary, weights, hashes, first) @ directions
        search = _search(items, vocabulary, weights, directions, latent)
        found = found.union(rows.mapInArrow(search, "doc_id long, item_id long, share double"))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold items of the benchmark, with the items."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
