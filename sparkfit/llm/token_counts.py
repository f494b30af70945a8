"""Token counts of whole texts by merging ranked pairs in ragged NumPy arrays.

The words of many texts lie end to end in one array of symbols. In each
step every word merges its own lowest-ranked pair, all words at the same
time, until none has a pair left to merge. What counts is how many symbols
survive; the ids themselves are never needed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.text_batches import text_blocks
from sparkfit.llm.tokenizing import PieceTable, check_cuts, tokenizer_text
from sparkfit.sources.tables import read_table

# How byte-level tokenizers cut a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes in
    order for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeTable:
    """Ranks and results of the merges of a byte-level pair encoding."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        self.size = len(vocabulary)
        self.byte_symbols = np.array([vocabulary[c] for c in byte_characters()], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        codes = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=np.int64)
        self.results = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.ranks = np.argsort(codes, kind="stable")
        self.codes = np.append(codes[self.ranks], NO_RANK)
        self.ranks = np.append(self.ranks, NO_RANK)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left * self.size + right
        at = np.searchsorted(self.codes, code)
        return np.where(self.codes[at] == code, self.ranks[at], NO_RANK)


def count_symbols(words: Sequence[bytes], table: MergeTable) -> np.ndarray:
    """Symbols left of each word once no pair can be merged; words must not be empty."""
    counts = np.array([len(w) for w in words], dtype=np.int64)
    if not len(counts):
        return counts
    symbols = table.byte_symbols[np.frombuffer(b"".join(words), dtype=np.uint8)]
    word = np.repeat(np.arange(len(counts)), counts)
    ranks = np.full(len(symbols), NO_RANK)
    inner = np.flatnonzero(word[:-1] == word[1:])
    ranks[inner] = table.rank(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lengths = np.diff(np.r_[starts, len(word)])
        lowest = np.minimum.reduceat(ranks, starts)
        going = np.repeat(lowest < NO_RANK, lengths)
        if not going.all():
            lowest, lengths = lowest[lowest < NO_RANK], lengths[lowest < NO_RANK]
            symbols, word, ranks = symbols[going], word[going], ranks[going]
            if not len(symbols):
                break
        merging = ranks == np.repeat(lowest, lengths)
        places = np.flatnonzero(merging)
        # A run like "aaaa" merges its pairs from the left, and no symbol twice.
        opens = np.r_[True, np.diff(places) != 1]
        order = np.arange(len(places))
        places = places[(order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0]
        symbols[places] = table.results[ranks[places]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[places + 1] = False
        counts -= np.bincount(word[places], minlength=len(counts))
        places = places - np.arange(len(places))
        symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
        changed = np.unique(np.r_[places, places[places > 0] - 1])
        ranks[changed] = NO_RANK
        changed = changed[changed < len(symbols) - 1]
        changed = changed[word[changed] == word[changed + 1]]
        ranks[changed] = table.rank(symbols[changed], symbols[changed + 1])
    return counts


@lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> PieceTable:
    """Numbers of tokens of pieces of text; the strings of added tokens count as one each."""
    import regex

    check_cuts(tokenizer_json)
    content = json.loads(tokenizer_json)
    table = MergeTable(content["model"])
    words_of = regex.compile(WORD_PATTERN).findall
    added = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
    added_of = regex.compile("|".join(map(regex.escape, added))) if added else None

    def counts(pieces: list[str]) -> list[np.ndarray]:
        words, owners, extra = [], [], np.zeros(len(pieces), dtype=np.int64)
        for k, piece in enumerate(pieces):
            parts = [piece]
            if added_of and any(a in piece for a in added):
                parts = added_of.split(piece)
                extra[k] = len(parts) - 1
            for part in parts:
                found = words_of(part)
                words += found
                owners += [k] * len(found)
        symbols = count_symbols([w.encode() for w in words], table)
        total = np.bincount(np.array(owners, dtype=np.int64), weights=symbols, minlength=len(pieces))
        return list((extra + total.astype(np.int64)).reshape(-1, 1))

    return PieceTable(counts, "int64")


def count_tokens(docs: DataFrame, tokenizer_json: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add up the tokens of every text: ``id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Nulls and empty texts have no bytes and no tokens. Repeated rows and ids
    stay as they are; other columns are left out, whatever their names.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = "id " + rows.schema["id"].dataType.simpleString() + ", n_bytes long, n_tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counter(tokenizer_json)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                counts, bounds = table.values(block)
                sums = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, block.rows), pa.array(np.diff(block.bounds)),
                     pa.array(np.diff(sums[bounds]), pa.int64())], ["id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, schema).withColumnRenamed("id", id)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json",
                          tokenizer_folder: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_text(tokenizer, tokenizer_folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
