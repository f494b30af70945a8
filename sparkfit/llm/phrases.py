"""Phrases whose words occur together far more often than chance, per language.

A phrase can't be more frequent than its parts. So the frequent words get ids
first, the texts are stored as these ids, and phrases of two, three and more words
are counted in turn, each only where both of its shorter parts are frequent.
Every task counts in quotient filters, which are merged by shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.llm.count_filter import Packing, add_up, read_filter, write_filters
from sparkfit.llm.text_batches import find_words, mixed, text_blocks
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table
from sparkfit.sources.tables import read_table

# Bytes between words, and those of them that end a piece of text.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
WORD = ~BREAKS
WORD[[9, 32]] = False
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

# Frequent words that can have ids; their hashes go to every task, at most 256 MB.
MAX_WORDS = 1 << 25

# Different phrases that a task counts before it passes on its filters, and that a merging task gets on average.
TASK_PHRASES = 2_000_000

# Bits that tell which phrases are frequent, by hash: 8 MB for any number of phrases. More phrases than bits prune less and lose nothing.
MARK_BITS = 26


def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _words(batch: pa.RecordBatch):
    """Blocks of a batch with their words, the words' hashes within their languages, and the language of each row."""
    langs = batch.column("lang").to_pylist()
    keys = {lang: _language_hash(lang) for lang in set(langs)}
    own = np.array([keys[lang] for lang in langs], np.uint64)
    for block in text_blocks(batch.column("text")):
        words = find_words(block, WORD, fold=True)
        rows = words.row_of_each()
        yield block, words, rows, mixed(words.hashes ^ own[block.first + rows]), langs


def count_words(texts: DataFrame) -> DataFrame:
    """All words of ``text`` per ``lang``, with ASCII capitals lowered: lang, word, hash, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, rows, hashes, langs in _words(batch):
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                data = FOLD[block.data].tobytes()
                content = [data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array([langs[block.first + r] for r in rows[first]], pa.string()), pa.array(content, pa.string()),
                                                  pa.array(found.view(np.int64)), pa.array(n)], ["lang", "word", "hash", "n"])

    counted = texts.mapInArrow(count, "lang string, word string, hash long, n long")
    return counted.groupBy("lang", "word").agg(F.min("hash").alias("hash"), F.sum("n").alias("n"))


def _find_ids(dictionary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Ids from 1 on by place in the sorted dictionary, 0 for words that aren't in it."""
    at = np.minimum(np.searchsorted(dictionary, hashes), len(dictionary) - 1)
    return np.where(dictionary[at] == hashes, at + 1, 0)


def text_ids(texts: DataFrame, dictionary: np.ndarray) -> DataFrame:
    """The texts as word ids of four bytes in ``ids``; zeros stand for other words and for the borders of pieces."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, rows, hashes, _ in _words(batch):
                if not len(hashes):
                    continue
                ended = np.r_[0, np.cumsum(BREAKS[block.data])]
                border = np.r_[False, (ended[words.starts[1:]] > ended[words.ends[:-1]]) | (rows[1:] != rows[:-1])]
                places = np.arange(len(hashes)) + np.cumsum(border)
                ids = np.zeros(places[-1] + 1, "<u4")
                ids[places] = _find_ids(dictionary, hashes)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()]})

    return texts.mapInArrow(encode, "ids binary")


def _marks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The bit that stands for each phrase."""
    return (mixed(left ^ mixed(right)) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _marked(phrases: DataFrame) -> np.ndarray:
    """Bits of all phrases in ``phrases``, as an array of bytes."""
    bits = phrases.groupBy(F.shiftright("mark", 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 AS int))")).alias("bits"))
    found = bits.toPandas()
    marks = np.zeros(1 << (MARK_BITS - 6), "<i8")
    marks[found["place"]] = found["bits"]
    return marks.view(np.uint8)


def count_phrases(texts: DataFrame, packing: Packing, min_count: int, marks: np.ndarray | None, shard_bits: int,
                  task_phrases: int = TASK_PHRASES) -> DataFrame:
    """Phrases of ``packing.size`` words that occur at least ``min_count`` times: halves of their number, n and mark.

    ``marks`` tells which phrases of one word less are frequent; without it all
    words with ids count.
    """
    size = packing.size

    def occurrences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = len(ids) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        known = np.r_[0, np.cumsum(ids > 0)]
        if marks is None:
            at = np.flatnonzero(known[size:] - known[:-size] == size)
        else:
            parts = np.flatnonzero(known[size - 1:] - known[:1 - size] == size - 1)
            bits = _marks(*Packing(size - 1, packing.bits).pack(ids[parts + k] for k in range(size - 1)))
            frequent = np.zeros(count + 1, bool)
            frequent[parts] = marks[bits >> 3] >> (bits & 7) & 1
            at = np.flatnonzero(frequent[:-1] & frequent[1:])
        return packing.pack(ids[at + k] for k in range(size))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = add_up(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)), []

        def merged():
            return add_up(*(np.concatenate(parts) for parts in zip(held, *[(a, b, np.ones(len(a), np.int64)) for a, b in fresh])))

        for batch in batches:
            for data in batch.column("ids"):
                fresh.append(occurrences(np.frombuffer(data.as_buffer(), "<u4")))
                if sum(len(a) for a, _ in fresh) >= task_phrases:
                    held, fresh = merged(), []
                    if len(held[0]) >= task_phrases:
                        yield pa.RecordBatch.from_pylist(write_filters(packing, *held, shard_bits), filter_schema)
                        held = tuple(part[:0] for part in held)
        yield pa.RecordBatch.from_pylist(write_filters(packing, *merged(), shard_bits), filter_schema)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        filters = [read_filter(packing, stored, shard_bits) for stored in pdf.to_dict("records")]
        left, right, n = add_up(*(np.concatenate(parts) for parts in zip(*filters)))
        kept = n >= min_count
        left, right = left[kept], right[kept]
        return pd.DataFrame({"left": left.astype(np.int64), "right": right.astype(np.int64), "n": n[kept], "mark": _marks(left, right)})

    binary = ["runs", "lefts", "rights", "counts", "large"]
    filter_schema = pa.schema([("shard", pa.int32()), ("quotient_bits", pa.int32()), *[(c, pa.binary()) for c in binary]])
    filters = texts.mapInArrow(count, "shard int, quotient_bits int, " + ", ".join(f"{c} binary" for c in binary))
    return filters.groupBy("shard").applyInPandas(merge, "left long, right long, n long, mark long")


def _phrase_ids(phrases: DataFrame, packing: Packing) -> DataFrame:
    """Phrases with their word ids instead of their numbers: ids, n."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            columns = packing.unpack(pdf["left"].to_numpy().astype(np.uint64), pdf["right"].to_numpy().astype(np.uint64))
            yield pd.DataFrame({"ids": list(np.stack(columns, axis=1).astype(np.int32)), "n": pdf["n"]})

    return phrases.select("left", "right", "n").mapInPandas(unpack, "ids array<int>, n long")


def frequent_phrases(docs: DataFrame, lang: str, text: str, min_count: int, max_words: int,
                     task_phrases: int = TASK_PHRASES) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words with ``min_count`` occurrences (lang, words, n), and all words per lang."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    counts = write_table(count_words(texts), work_path(spark, "phrase_words"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.where(F.col("n") >= min_count)
    if frequent.count() >= MAX_WORDS:
        raise ValueError(f"more than {MAX_WORDS} words occur {min_count} times or more; raise min_count")
    dictionary = np.sort(frequent.select("hash").toPandas()["hash"].to_numpy(np.int64).view(np.uint64))
    words = frequent.select(F.array("word").alias("words"), "lang", "n")
    if not len(dictionary):
        return words.select("lang", "words", "n"), totals

    bits = len(dictionary).bit_length()
    ids = write_table(text_ids(texts, dictionary), work_path(spark, "phrase_texts"))
    every = sum(row["total"] for row in totals.collect())
    marks, found = None, []
    for size in range(2, max_words + 1):
        packing = Packing(size, bits)
        shard_bits = min(max(8, every // task_phrases).bit_length(), packing.half)
        level = write_table(count_phrases(ids, packing, min_count, marks, shard_bits, task_phrases), work_path(spark, "phrase_counts"))
        found.append(_phrase_ids(level, packing))
        marks = _marked(level)
        if not marks.any():
            break

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            yield batch.append_column("id", pa.array(_find_ids(dictionary, hashes), pa.int32()))

    names = frequent.select("lang", "word", "hash").mapInArrow(number, "lang string, word string, hash long, id int").drop("hash")
    phrases = found[0]
    for level in found[1:]:
        phrases = phrases.unionByName(level)
    spelled = (phrases.select("ids", "n", F.posexplode("ids").alias("place", "id")).join(names, "id").groupBy("ids", "n")
               .agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("places")))
    spelled = spelled.select("lang", F.col("places.word").alias("words"), "n")
    return write_table(spelled.unionByName(words), work_path(spark, "frequent_phrases")), totals


def mine_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 100, max_words: int = 5, top: int = 2000,
                 absorbed: int = 100, task_phrases: int = TASK_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by how much their weakest cut holds together.

    Texts are cut into pieces at . , ; : ! ? and line breaks, and these into words
    at spaces and tabs; A to Z count as a to z. A phrase has 2 to ``max_words`` words of a
    piece and occurs a ≥ ``min_count`` times. If its parts at a cut occur l and r
    times and the language has n words, the cut scores ⌊1000·a·n / (l·r)⌋, and
    the lowest score counts, of equal ones the first cut's. A phrase is left out if a longer
    one that holds it occurs at least ``absorbed`` percent as often.

    Null texts count as empty and a null language as ``und``. Returns lang, rank,
    phrase, a, l, r, n and score. Texts are read whole, and memory follows the longest one.
    """
    counts, totals = frequent_phrases(docs, lang, text, min_count, max_words, task_phrases)
    counts = counts.select("lang", "words", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"))
    phrases = counts.where(F.size("words") > 1)

    # Whatever absorbs a phrase also holds a phrase of one word more that absorbs it, so only those are compared.
    inner = phrases.where(F.size("words") > 2).select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.array_join(F.slice("words", F.lit(1), F.size("words") - 1), " "), F.array_join(F.slice("words", F.lit(2), F.size("words") - 1), " "))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")), " ").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    cuts = cuts.join(F.broadcast(totals.withColumnRenamed("total", "n")), "lang")
    # Decimals keep the products exact beyond 64 bits.
    cuts = cuts.withColumn("score", F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w")).select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return weakest.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of the documents in every language."""
    return mine_phrases(read_table(spark, folder, "documents"))
