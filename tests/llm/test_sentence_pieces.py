"""Encoding and decoding against the sentencepiece library."""

import random

import numpy as np
import pytest
import sentencepiece

from seaward.llm.sentence_pieces import Pieces, decode_ids, encode_texts, read_model


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_ids_are_those_of_the_library(model):
    pieces, library = Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(5)
    parts = ["a", "e", "t", "h", " ", "   ", "é", "漢", "▁", "\n", "\0", "<s>", "<0x41>", "the", "ing", "7", "🎉", *pieces.ids]
    letters, odd = "etaoinshrdlu ", parts[:17]
    texts = ["", " ", "a", "ab1" * 9000, " " * 5000, "e" * 5000]
    texts += ["".join(draw.choices(kind, k=draw.randint(0, 50))) for kind in (parts, letters, odd) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(pieces.packed(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text


def test_every_row_comes_back(spark, model):
    texts = [None, "", "  two  blanks ", "Zeile\nund ▁ Zeichen 漢字 🎉", "long " * 60_000, "x" * 200_000]
    rows = [(i, text, b"own") for i, text in enumerate(texts)] + [(2, texts[2], b"own"), (None, "no number", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = decode_ids(encode_texts(docs, model), model).collect()
    wanted = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        wanted.append((doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids)))
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted([(r.doc_id, bytes(r.ids), r.text) for r in found], key=key) == sorted(wanted, key=key)
    assert encode_texts(docs.limit(0), model).count() == 0
    assert decode_ids(spark.createDataFrame([(1, None)], "doc_id long, ids binary"), model).first().text is None
