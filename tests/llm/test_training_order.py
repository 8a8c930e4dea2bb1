"""The permutation, and round trips from texts to written shards and back."""

import base64
import os
import random

import numpy as np
import pytest
import regex

from stormcart.llm.training_order import END_OF_TEXT, PATTERN, Tokenizer, in_training_order, permuted, read_from, write_shards

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_permutation():
    for count in (1, 2, 3, 5, 64, 65, 1000, 100_003):
        order = permuted(np.arange(count), count)
        assert (np.sort(order) == np.arange(count)).all()
        assert count < 1000 or abs(np.corrcoef(order, np.arange(count))[0, 1]) < 0.1
    assert (permuted(np.arange(1000), 1000, 1) != permuted(np.arange(1000), 1000, 2)).any()


def texts():
    random.seed(4)
    signs = ["the", "it's", "'s", "Été", "12,5", "...", "漢字", "\n", "a\nb", "\t", " ", "́x", "", "I'll", "😀"]
    return [" ".join(random.choice(signs) for _ in range(random.randrange(1, 60))) for _ in range(300)]


def merged(word, ranks):
    """Byte-pair encoding by its definition: join the neighbours of the lowest rank until none is left."""
    parts = [word[i : i + 1] for i in range(len(word))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        at = min(pairs)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[x] for x in parts]


def test_ids_equal_byte_pair_merges():
    with open(RANKS, "rb") as file:
        data = file.read()
    tokenizer = Tokenizer(data)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    for text in texts():
        wanted = [i for word in regex.findall(PATTERN, text) for i in merged(word.encode(), ranks)]
        assert np.frombuffer(tokenizer.encode(text), dtype="<u2").tolist() == wanted


def test_round_trip_and_resuming(spark, tmp_path):
    rows = [*enumerate(["", None, "a " * 40_000, *texts()])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, slot int").repartition(3)
    sequences = in_training_order(frame, RANKS, length=16, shard=100)
    found = sorted(sequences.collect(), key=lambda r: r.slot)
    assert [r.slot for r in found] == list(range(len(found)))
    folder = tmp_path / "out"
    write_shards(sequences, str(folder))
    files = sorted(folder.glob("*.records"))
    assert [f.stat().st_size for f in files[:-1]] == [3200] * (len(files) - 1)
    for r in found[::97]:
        assert files[r.shard].read_bytes()[r.offset : r.offset + 32] == r.tokens
    with open(RANKS, "rb") as file:
        coder = Tokenizer(file.read()).coder
    parts = {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.part)):
        parts.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, dtype="<u2")[: r.n_tokens].tolist())
    for i, text in rows:
        assert parts[i][-1] == END_OF_TEXT and coder.decode(parts[i][:-1]) == (text or "")
    for slot in (0, 777, len(found) - 1, len(found)):
        assert [tuple(r) for r in read_from(spark, str(folder), slot, 16).collect()] == [(r.slot, r.tokens) for r in found[slot:]]
    with pytest.raises(FileExistsError):
        write_shards(sequences, str(folder))


def test_order_is_the_same_for_other_files_and_partitions(spark):
    rows = [(i % 290 or None, t) for i, t in enumerate(texts())] + [(7, "again")] * 3
    random.seed(5)
    orders = []
    for partitions in (1, 4, 12):
        random.shuffle(rows)
        frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
        orders.append([(r.slot, r.doc_id, r.part, r.tokens) for r in in_training_order(frame, RANKS, length=16).sort("slot").collect()])
    assert orders[0] == orders[1] == orders[2]


def test_repeated_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(r.slot for r in in_training_order(frame, RANKS).collect()) == [0, 1, 2]
    assert in_training_order(frame.limit(0), RANKS).count() == 0
