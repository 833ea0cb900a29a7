"""SentencePiece ids against the library itself.  All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from stratum.llm import pieces

ODD = [None, "", " ", "  a  b", "\tx\n y\r\n", "a▁b", "　x", "<s>hi</s> <unk> <0x41>", "ｱﾞ ﬁ é é", "\x00a\x01", "😀 x", "A ",
       "漢字かな 漢字", " " * 300 + "x", "a" * 999, "=-" * 77, "messages messages" * 9]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def test_ids_and_texts_equal_the_library(spark, model_file, library):
    rows = [(k, text, [1]) for k, text in enumerate(ODD)] + [(None, "no id", None), (3, ODD[3], None)]
    documents = spark.createDataFrame(rows, "doc_id LONG, text STRING, ids ARRAY<INT>")
    found = pieces.encode(documents, model_file, decoded=True).collect()
    expected = [(k, library.encode(text or "")) for k, text, _ in rows]
    assert sorted(map(str, ((r.doc_id, r.ids) for r in found))) == sorted(map(str, expected))
    assert all(r.decoded == library.decode(r.ids) for r in found)
    assert pieces.encode(documents.limit(0), model_file).count() == 0


def test_merges_of_random_pieces_equal_the_library(model_file, library):
    with open(model_file, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    rng = random.Random(3)
    texts = ["".join(rng.choices(names, k=25)) for _ in range(2000)]
    texts += ["".join(rng.choices(" aeionst=-/", k=60)) for _ in range(2000)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == library.encode(texts)


def test_very_long_texts_and_words(model_file, library):
    with open(model_file, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    rng = random.Random(4)
    texts = ["short", " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(200_000)),
             " " * 6000 + "ab" * 5000]
    assert [ids.tolist() for ids in encoder.encode(texts)] == library.encode(texts)


def test_decoding_takes_any_ids(spark, model_file, library):
    ids = [None, [], [1, 28705, 300], [3 + 0xE2, 3 + 0x96, 28705, 300], [264, 0, 300]]
    encoded = spark.createDataFrame([(k, row) for k, row in enumerate(ids)], "n INT, ids ARRAY<INT>")
    found = {row.n: row.decoded for row in pieces.decode(encoded, model_file).collect()}
    assert found == {k: library.decode(row or []) for k, row in enumerate(ids)}
