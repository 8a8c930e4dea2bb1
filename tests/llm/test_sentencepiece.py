"""Encoding against the library's own search for the best total score, and round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from stormcart.llm.sentencepiece import Decoder, Encoder, Pieces, decode_texts, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load(PATH)


def field(number, content):
    size, head = len(content), b""
    while size > 127:
        head += bytes([size & 127 | 128])
        size >>= 7
    return bytes([number << 3 | 2]) + head + bytes([size]) + content


def as_unigram():
    """The same model, marked as one whose encoder maximises the total score.

    A later message of a serialized model overrides single fields of an earlier one, so it is
    enough to add a trainer message with the other model type.
    """
    with open(PATH, "rb") as file:
        return sentencepiece.SentencePieceProcessor(model_proto=file.read() + field(2, bytes([3 << 3, 1])))


def texts():
    random.seed(8)
    letters = "the of and retion été straße que ción 漢字 1234 ,.;()\n\t'\"x y z"
    words = lambda n: " ".join("".join(random.choice(letters.replace(" ", "")) for _ in range(random.randrange(1, 12))) for _ in range(n))
    return ["a", "Hello world", "The theory of everything", *(words(n) for n in (3, 30, 300) for _ in range(20))]


def test_total_score_equals_the_librarys(pieces):
    encoder, library = Encoder(pieces), as_unigram()
    total = lambda ids: sum(pieces.scores[i] for i in ids)
    for text in texts():
        # The library adds in single precision, where one unknown character's score hides the
        # others; and only its search for several best encodings is exact.
        text = "".join(c for c in text if c == " " or c in encoder.characters)
        assert total(np.frombuffer(encoder.encode(text), dtype=np.int32)) == pytest.approx(total(library.nbest_encode(text, nbest_size=2)[0]), rel=1e-6)


def test_round_trip(spark, pieces):
    odd = ["", None, " ", "   ", " a", "a ", "a  b   c", "▁", "a▁ ▁b", "\x00\x01", "😀 👩‍👩‍👧 \u202e", "\n\n", "x" * 50_000, "<s> </s> <0x41> <unk>"]
    rows = [(i, t, [1]) for i, t in enumerate([*odd, *texts()])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, tokens array<int>").repartition(3)
    found = {r.doc_id: r for r in decode_texts(encode_texts(frame, PATH), PATH).collect()}
    assert [found[i].text for i, _, _ in rows] == [t for _, t, _ in rows]
    assert found[0].tokens == [] and found[1].tokens is None
    assert encode_texts(frame.limit(0), PATH).count() == 0


def test_decoding_equals_the_librarys(pieces):
    library, decoder = sentencepiece.SentencePieceProcessor(model_file=PATH), Decoder(pieces)
    for text in texts():
        assert decoder.decode(library.encode(text)) == library.decode(library.encode(text)) == text
