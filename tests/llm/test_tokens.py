"""Counts, files and packing of token ids against the tokenizers library."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sparkfit.llm.key_index import KeyIndex
from sparkfit.llm.packing import hilbert_keys, pack_documents
from sparkfit.llm.text_batches import text_blocks
from sparkfit.llm.token_counts import count_tokens
from sparkfit.llm.token_files import read_token_files, write_token_files
from sparkfit.llm.tokenizing import encoder, tokenizer_text
from sparkfit.session import work_path


def expected(folder, name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_give_the_ids_of_whole_texts(tokenizers_folder):
    rng = np.random.default_rng(3)
    signs = list(" \n\t.,ab'sZé 　日—1<|") + ["한국 ", "'re", ".\n", " \n"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(5000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        table = encoder(tokenizer_text(name, tokenizers_folder))
        got = []
        for block in text_blocks(pa.array(texts), 5000):
            ids, bounds = table.values(block)
            got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        assert got == expected(tokenizers_folder, name, texts)


def test_counts_equal_the_library(odd_docs, tokenizers_folder):
    rows = odd_docs.collect()
    want = expected(tokenizers_folder, "byte_bpe_50k.json", [r.text for r in rows])
    got = count_tokens(odd_docs, tokenizer_text("byte_bpe_50k.json", tokenizers_folder)).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(
        ((r.doc_id, len((r.text or "").encode()), len(w)) for r, w in zip(rows, want)), key=key)


def test_key_index_finds_all_records_and_no_others():
    keys = np.array([5, -3, 5, 2**62, 0, 5, *range(100, 5000)])
    index = KeyIndex.from_arrays(KeyIndex.build(keys).arrays())
    asked = np.array([5, 77, 0, *range(100, 200), *range(10**6, 10**6 + 5000)])
    places, records = index.find(asked)
    assert sorted(zip(asked[places].tolist(), records.tolist())) == sorted(
        (int(k), i) for i, k in enumerate(keys) if k in set(asked.tolist()))


def test_token_files_round_trip(spark, odd_docs, tokenizers_folder):
    folder = work_path(spark, "test_files")
    shards = write_token_files(odd_docs, folder, tokenizer_text("byte_bpe_50k.json", tokenizers_folder), end_id=0)
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    want, start = [], 0
    for row, ids in zip(rows, expected(tokenizers_folder, "byte_bpe_50k.json", [r.text for r in rows])):
        want.append((row.doc_id, start, [*ids, 0]))
        start += len(ids) + 1
    got = read_token_files(odd_docs, folder).orderBy("start").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert shards.groupBy().sum("documents").first()[0] == len(rows)
    missing = spark.createDataFrame([(99,), (7,)], "doc_id long")
    assert [r.doc_id for r in read_token_files(missing, folder).collect()] == [7]


def test_token_files_of_no_documents(spark, odd_docs, tokenizers_folder):
    folder = work_path(spark, "test_files")
    write_token_files(odd_docs.limit(0), folder, tokenizer_text("byte_bpe_50k.json", tokenizers_folder), end_id=0)
    assert read_token_files(odd_docs, folder).count() == 0


def test_curve_visits_neighbouring_cells():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_token_once(spark, odd_docs, tokenizers_folder):
    rows = odd_docs.collect()
    want = sorted([*ids, 1] for ids in expected(tokenizers_folder, "word_bpe_49k.json", [r.text for r in rows]))
    pieces = pack_documents(odd_docs, tokenizer_text("word_bpe_49k.json", tokenizers_folder), end_id=1, length=64).collect()
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    docs, held = [], []
    for before, piece in zip([None, *pieces], pieces):
        same = before is not None and before.sequence_id == piece.sequence_id
        assert piece.offset == (before.offset + before.length if same else 0)
        assert same or before is None or before.offset + before.length == 64
        assert piece.start == len(held) and piece.length * 4 == len(piece.ids)
        held += np.frombuffer(piece.ids, "<u4").tolist()
        if len(held) == piece.doc_tokens:
            docs.append(held)
            held = []
    assert not held and sorted(docs) == want
    assert zlib.crc32(pieces[0].ids) == spark.createDataFrame([(pieces[0].ids,)], "b binary").selectExpr("crc32(b)").first()[0]
    assert pack_documents(odd_docs.limit(0), tokenizer_text("word_bpe_49k.json", tokenizers_folder), 1).count() == 0
