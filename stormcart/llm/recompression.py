"""Removal of long repeated passages, found by recompression.

Every document is a sequence of word fingerprints. Rounds of recompression shorten it:
first a run of one symbol becomes one symbol, then pairs do (each symbol is a left or a
right one by its fingerprint; a left one followed by a right one merge). A new symbol's
name is a fingerprint of what it stands for, so that all tasks name alike without a
shared dictionary. Equal passages thus get equal symbols inside, wherever they stand;
only symbols near the passage's ends may differ.

For each symbol the rounds also keep the range of words that fixes it. A symbol of the
last round whose range occurs once in the corpus proves that every window around it is
unique. The few windows without such a proof are compared exactly, by 96-bit
fingerprints, so the result does not depend on the symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.rows import read_table, row_key
from stormcart.llm.text import SpanHasher, Words, blocks, find_words, mix, ragged

WINDOW = 35
ROUNDS = 3

_PAIR = np.uint64(0xD6E8FEB86659FD93)


def shared_symbols(values: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges [low, high) that fix the pairs made in the last round of recompression."""
    names = values
    low = np.arange(len(values))
    high = low + 1
    made = np.zeros(len(values), dtype=bool)
    for turn in range(rounds):
        # Runs. Where one begins and ends depends on the symbols beside it.
        head = np.ones(len(names), dtype=bool)
        np.not_equal(names[1:], names[:-1], out=head[1:])
        first = np.flatnonzero(head)
        last = np.append(first[1:], len(names)) - 1
        length = (last - first + 1).astype(np.uint64)
        names = np.where(length > 1, mix(names[first] + length * _PAIR), names[first])
        low, high = low[np.maximum(first - 1, 0)], high[np.minimum(last + 1, len(high) - 1)]
        # Pairs. A symbol that stays alone depends on the one that it could have joined.
        left = (mix(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(names), dtype=bool)
        joins[:-1] = left[:-1] & ~left[1:]
        joined = np.zeros(len(names), dtype=bool)
        joined[1:] = joins[:-1]
        alone_left, alone_right = left & ~joins, ~left & ~joined
        next_high, previous_low = np.append(high[1:], high[-1:]), np.append(low[:1], low[:-1])
        low = np.where(alone_right, previous_low, low)
        high = np.where(alone_left | joins, next_high, high)
        after = np.append(names[1:], names[-1:])
        names = np.where(joins, mix(names * _PAIR + mix(after)), names)
        stays = ~joined
        names, low, high, made = names[stays], low[stays], high[stays], joins[stays]
    return low[made], high[made]


def _with_gaps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints with a separator before and after each document, and each document's start."""
    counts = words.counts
    begins = words.first[:-1] + np.arange(len(counts)) + 1
    values = np.empty(len(words.starts) + len(counts) + 1, dtype=np.uint64)
    gaps = np.append(0, begins + counts)
    values[gaps] = mix(np.arange(len(gaps), dtype=np.uint64) + np.uint64(1 << 40))
    is_word = np.ones(len(values), dtype=bool)
    is_word[gaps] = False
    values[is_word] = words.hashes()
    return values, begins


def _symbol_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = find_words(batch.column("text"))
            counts = words.counts
            values, begins = _with_gaps(words)
            low, high = shared_symbols(values)
            doc = np.searchsorted(begins, low, side="right") - 1
            inside = (low > 0) & (high - low <= window) & (high <= begins[doc] + counts[doc])
            low, high, doc = low[inside], high[inside], doc[inside]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(SpanHasher(values).spans(low, high).view(np.int64)),
                    pa.array(batch.column("key").to_numpy()[doc]),
                    pa.array((low - begins[doc]) * 64 + high - low),
                ],
                names=["symbol", "key", "at"],
            )

    return run


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column and the row of each."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), counts)


def _open_windows(words: Words, unique: pa.Array, window: int) -> np.ndarray:
    """First words of the windows that no unique symbol proves to be unique."""
    counts = words.counts
    at, doc = _flat(unique)
    low, high = at // 64, at // 64 + at % 64
    # Windows [p, p + window) around [low, high) begin from high - window to low.
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(change, words.first[doc] + np.maximum(high - window, 0), 1)
    np.add.at(change, words.first[doc] + low + 1, -1)
    begins = ragged(words.first[:-1], np.maximum(counts - window + 1, 0))
    return begins[np.cumsum(change)[begins] == 0]


def _window_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = find_words(batch.column("text"))
            begins = _open_windows(words, batch.column("unique_symbols"), window)
            values = words.hashes()
            doc = np.searchsorted(words.first, begins, side="right") - 1
            name = SpanHasher(values).spans(begins, begins + window)
            check = SpanHasher(mix(values + _PAIR)).spans(begins, begins + window)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(name.view(np.int64)),
                    pa.array((check >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    pa.array(batch.column("key").to_numpy()[doc]),
                    pa.array((begins - words.first[doc]).astype(np.int64)),
                ],
                names=["name", "check", "key", "at"],
            )

    return run


def _kept_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = find_words(batch.column("text"))
            counts = words.counts
            repeated = np.zeros(len(words.starts) + 1, dtype=np.int64)
            repeated[_open_windows(words, batch.column("unique_symbols"), window)] = 1
            at, doc = _flat(batch.column("unique_windows"))
            repeated[words.first[doc] + at] = 0
            begins = np.flatnonzero(repeated)
            change = np.zeros(len(words.starts) + 1, dtype=np.int64)
            change[begins] += 1
            np.add.at(change, begins + window, -1)
            kept = np.cumsum(change)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(kept)])[words.first]
            # Each kept word and one space after it, but for a document's last.
            starts, sizes = words.starts[kept], (words.ends - words.starts)[kept]
            data = np.append(words.data, np.uint8(32))[_words_and_spaces(starts, sizes, len(words.data))]
            ends = np.concatenate([[0], np.cumsum(sizes + 1)])[before]
            texts = [data[a : max(a, b - 1)].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts.astype(np.int64)),
                    pa.array((counts - np.diff(before)).astype(np.int64)),
                    pa.array(texts, type=pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def _words_and_spaces(starts: np.ndarray, sizes: np.ndarray, space: int) -> np.ndarray:
    """Positions of the bytes of each word, each word followed by the position ``space``."""
    found = ragged(starts, sizes + 1)
    found[np.cumsum(sizes + 1) - 1] = space
    return found


def _once(found: DataFrame, by: list[str], name: str) -> DataFrame:
    """Per document, where it holds values that occur once in all documents."""
    once = found.groupBy(*by).agg(F.count("*").alias("n"), F.max("key").alias("key"), F.max("at").alias("at"))
    return once.where("n = 1").groupBy("key").agg(F.collect_list("at").alias(name))


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a passage of ``window`` words that occurs elsewhere.

    A passage is ``window`` consecutive words of one document; it is repeated if the same
    words also begin anywhere else, in the same document or another. All its copies go.
    Passages are judged on the texts as given.

    Returns one row per input row: doc_id, n_words, n_removed and kept_text (the other
    words, joined by one space). A null text has no words. Repeated rows are copies of each
    other. ``window`` is 63 at most. Other columns are ignored.
    """
    if not 1 <= window < 64:
        raise ValueError("window must be from 1 to 63 words")
    key = row_key(documents, "doc_id", "text")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    symbols = rows.select("key", "text").mapInArrow(_symbol_rows(window), "symbol long, key long, at long")
    unique_symbols = _once(symbols, ["symbol"], "unique_symbols")
    known = rows.join(unique_symbols.hint("shuffle_hash"), "key", "left")
    windows = known.mapInArrow(_window_rows(window), "name long, check int, key long, at long")
    unique_windows = _once(windows, ["name", "check"], "unique_windows")
    return known.join(unique_windows.hint("shuffle_hash"), "key", "left").mapInArrow(
        _kept_rows(window), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated passages of 35 words, as counts and a digest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
