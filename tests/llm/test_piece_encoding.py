"""Piece ids against the sentencepiece library."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from sparkfit.llm.piece_encoding import decode_pieces, document_pieces, encode_pieces, read_model

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(tokenizers_folder):
    return SentencePieceProcessor(model_file=os.path.join(tokenizers_folder, MODEL))


def test_ids_and_texts_equal_the_library(spark, odd_docs, library, tokenizers_folder):
    choose = random.Random(7)
    pieces = [library.id_to_piece(i).replace("▁", choose.choice(" ▁")) for i in range(3, library.get_piece_size())]
    texts = ["".join(choose.choices(pieces, k=choose.randint(1, 9))) for _ in range(2000)]
    texts += ["".join(choose.choices(signs, k=choose.randint(0, 30))) for signs in ("ab", "the in", "   a\n", "é\0x​ ") for _ in range(500)]
    texts += [r.text for r in odd_docs.collect()] + ["x" * 3000, " " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = read_model(MODEL, tokenizers_folder)
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.text == library.decode(ids), texts[row.doc_id]


def test_digests_of_documents(spark, sf0001, library, tokenizers_folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_pieces(spark, sf0001, model_folder=tokenizers_folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_no_documents(odd_docs, tokenizers_folder):
    assert encode_pieces(odd_docs.limit(0), read_model(MODEL, tokenizers_folder)).count() == 0
