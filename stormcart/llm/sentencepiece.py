"""SentencePiece encoding and decoding by best total piece score.

An Aho-Corasick automaton over all pieces reads a text once and reports, at every
character, each piece that ends there. Each report may improve the best score of the text so
far (Viterbi). No piece reaches over the start of a word, so words are encoded one by one,
and a worker remembers the words that it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.remembered import Remembered
from stormcart.llm.rows import read_table, tokenizer_file

MODEL = "piece_bpe_32k.model"
SPACE = "\u2581"

#: How much worse than the worst piece a character without a piece counts, as in the library.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """A model's vocabulary: text, score and kind ('n'ormal, 'b'yte or 's'pecial) by id."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str
    unknown: int

    @staticmethod
    def load(path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        kinds = "".join("b" if model.is_byte(i) else "s" if special(i) else "n" for i in ids)
        texts = tuple(model.id_to_piece(i) for i in ids)
        if any(k == "n" and re.search(f"[^{SPACE}]{SPACE}", x) for k, x in zip(kinds, texts, strict=True)):
            raise ValueError("the model has pieces that reach over the start of a word")
        return Pieces(texts, tuple(model.get_score(i) for i in ids), kinds, model.unk_id())

    @cached_property
    def bytes(self) -> list[int]:
        """The id of each byte's piece; the unknown piece where there is none."""
        found = {int(x[3:5], 16): i for i, (x, k) in enumerate(zip(self.texts, self.kinds, strict=True)) if k == "b"}
        return [found.get(b, self.unknown) for b in range(256)]


class Encoder:
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.automaton = ahocorasick.Automaton()
        normal = [i for i, k in enumerate(pieces.kinds) if k == "n"]
        for i in normal:
            self.automaton.add_word(pieces.texts[i], (len(pieces.texts[i]), pieces.scores[i], i))
        self.automaton.make_automaton()
        self.characters = frozenset(pieces.texts[i] for i in normal if len(pieces.texts[i]) == 1)
        self.unknown_score = min((pieces.scores[i] for i in normal), default=0.0) - UNKNOWN_PENALTY
        self.known = Remembered(self.word)

    def best(self, text: str) -> list[int]:
        """The pieces of the highest total score; the longest last piece if several tie."""
        n = len(text)
        scores = [0.0] + [float("-inf")] * n
        last = [(0, -1)] * (n + 1)
        known = self.characters.issuperset(text)
        for end, (length, score, piece) in self.automaton.iter(text) if known else self._with_unknown(text):
            score += scores[end + 1 - length]
            if score > scores[end + 1] or score == scores[end + 1] and length > last[end + 1][0]:
                scores[end + 1], last[end + 1] = score, (length, piece)
        found = []
        while n:
            length, piece = last[n]
            found += [piece] if piece >= 0 else [self.pieces.bytes[b] for b in reversed(text[n - 1].encode())]
            n -= length
        return found[::-1]

    def _with_unknown(self, text: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """The automaton's reports, and one for each character that has no piece."""
        missing = [k for k, c in enumerate(text) if c not in self.characters][::-1]
        for end, match in self.automaton.iter(text):
            while missing and missing[-1] <= end:
                yield missing.pop(), (1, self.unknown_score, -1)
            yield end, match
        while missing:
            yield missing.pop(), (1, self.unknown_score, -1)

    def word(self, word: str) -> bytes:
        """The ids of a word with the spaces before it, as 32-bit integers."""
        found = []
        # The sign that stands for spaces has no piece of its own; its bytes do.
        for k, part in enumerate(word.split(SPACE)):
            if k:
                found += [self.pieces.bytes[b] for b in SPACE.encode()]
            if part:
                found += self.best(part.replace(" ", SPACE))
        return np.array(found, dtype=np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers. An empty text has none."""
        if not text:
            return b""
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = re.findall(" *[^ ]+| +", " " + text)
        else:
            words = [" " + x for x in text.split(" ")]
        return self.known.join(words)


@lru_cache(maxsize=1)
def encoder_of(pieces: Pieces) -> Encoder:
    """A model's encoder, which a Python worker keeps from task to task."""
    return Encoder(pieces)


class Decoder:
    def __init__(self, pieces: Pieces):
        shown = {"n": lambda x: x.replace(SPACE, " ").encode(), "b": lambda x: bytes([int(x[3:5], 16)]), "s": lambda _: b""}
        self.shown = [shown[k](x) for k, x in zip(pieces.kinds, pieces.texts, strict=True)]
        self.shown[pieces.unknown] = " \u2047 ".encode()

    def decode(self, ids: list[int]) -> str:
        """The text of some ids. Bytes that are no UTF-8 show as the replacement character."""
        shown = self.shown
        return b"".join([shown[i] for i in ids])[1 if ids else 0 :].decode("utf-8", "replace")


def encode_texts(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` to each row's doc_id: the best-scored pieces of its whole text.

    ``model`` is a SentencePiece model file that the driver can read; its normaliser must be
    the identity. A null text has null tokens, an empty one none. Equal scores are settled
    in favour of the longest last piece. Repeated rows stay, other columns don't.
    """
    pieces = Pieces.load(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(pieces)
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                found = [encoder.encode(x or "") for x in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                tokens = pa.ListArray.from_arrays(
                    pa.array(ends, type=pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)), mask=part.column(1).is_null()
                )
                yield pa.RecordBatch.from_arrays([part.column(0), tokens], names=["doc_id", "tokens"])

    return documents.select("doc_id", text).mapInArrow(run, "doc_id long, tokens array<int>")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """Add the text of its ``tokens`` to each row; null where they are null."""
    pieces = Pieces.load(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(pieces)
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                texts = [None if x is None else decoder.decode(x) for x in part.column("tokens").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, type=pa.string())], names=["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens array<int>, text string")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and the digest of the text that they give back."""
    model = tokenizer_file(MODEL)
    decoded = decode_texts(encode_texts(read_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", F.sha2("text", 256).alias("text_sha256"))
