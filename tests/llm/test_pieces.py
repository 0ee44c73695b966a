"""Token ids equal those of the SentencePiece library."""

from __future__ import annotations

import os
import random
from array import array

import pytest
import sentencepiece

from shoplens.llm.pieces import PieceEncoder, piece_codec

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")

TEXTS = [
    "", " ", "  a  b ", "\n\tx y\r\n", "▁▁a▁", "a\0b", "ﬁ é ½ é", "</s> <s> <unk> <0x0A>", "日本語のテキスト" * 30, "\U0001f600\U0001fae8",
    " " * 1000 + "word" + " " * 37, "x" * 3000, "abcabcabd" * 500, "1234567 - 89.0", "don't (stop)!!!???", "﻿",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_equal_the_library_on_rows_of_random_pieces(library):
    with open(MODEL, "rb") as file:
        encoder = PieceEncoder(file.read())
    rng = random.Random(11)
    pieces = [library.id_to_piece(i) for i in range(259, len(library))]
    texts = TEXTS + [
        "".join(rng.choice(pieces) if rng.random() < 0.6 else rng.choice("aehinorst \n,1") for _ in range(rng.randint(1, 15))).replace(
            "▁", rng.choice([" ", "", "▁"]))
        for _ in range(10000)
    ]
    for text in texts:
        ids = array("i")
        encoder.encode(text, ids)
        assert ids.tolist() == library.encode(text, add_eos=True), text


def test_columns_of_ids_and_back(spark, library):
    encode, decode = piece_codec(spark, MODEL)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(99, None), (99, None)]
    df = spark.createDataFrame(rows, "ids int, text string")
    got = df.select("text", encode("text").alias("found")).select("text", "found", decode("found").alias("back")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.found == library.encode(row.text or "", add_eos=True)
        assert row.back == library.decode(row.found)
    assert df.limit(0).select(decode(encode("text"))).collect() == []


def test_rows_without_ids_between_others(spark, library):
    _, decode = piece_codec(spark, MODEL)
    texts = ["one two", None, "", "drei 日本"]
    rows = [(i, None if t is None else library.encode(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "n int, ids array<int>").coalesce(1)
    assert [r.back for r in df.select("n", decode("ids").alias("back")).orderBy("n").collect()] == ["one two", "", "", "drei 日本"]


def test_a_model_without_merges_is_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    with open(MODEL, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    proto.pieces[300].score = proto.pieces[301].score
    with pytest.raises(ValueError):
        PieceEncoder(proto.SerializeToString())
