"""Token ids of documents in binary files with access by document key.

A folder of token files holds, in ascending order of the document key:

- ``<shard>.ids``: the ids of the shard's documents end to end, little-endian,
  two bytes each if the vocabulary allows it and four otherwise;
- ``<shard>.index``: a minimal perfect hash from key to record, with
  fingerprints, and each record's first id and number of ids (NumPy arrays);
- ``shards``: a Parquet table with the key range and size of every shard.

Each task writes its files under a name of its own and then renames them, so
an attempt that dies leaves nothing that a reader would take for a shard, and
a repeated attempt writes the same bytes again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm import key_index
from sparkfit.llm.text_batches import runs_of_rows, text_blocks
from sparkfit.llm.tokenizing import encoder, id_type, tokenizer_text
from sparkfit.session import work_path
from sparkfit.sources.tables import read_table

# Null keys are stored under the smallest key.
NULL_KEY = -(1 << 63)
BATCH_IDS = 1 << 20


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or an address."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), os.path.abspath(path))


def _put(store: fs.FileSystem, temporary: str, final: str) -> None:
    try:
        store.move(temporary, final)
    except OSError:
        # Another attempt of the same task was first, with the same bytes.
        if store.get_file_info(final).type != fs.FileType.File:
            raise
        store.delete_file(temporary)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode all documents, each followed by ``end_id``, into ``folder``; return the table of shards.

    ``id`` must be a whole number; null ids sort first. Nulls and empty texts
    are stored as ``end_id`` alone. Documents that share an id stay side by
    side in the order of their texts. Without documents no shard is written.
    """
    rows = (docs.select(F.coalesce(F.col(id).cast("long"), F.lit(NULL_KEY)).alias("id"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id", "text"))
    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        shard = TaskContext.get().partitionId()
        table = encoder(tokenizer_json)
        own, final = f"{root}/_{uuid.uuid4().hex}", f"{root}/{shard:07d}"
        width = np.promote_types(table.dtype, id_type(end_id + 1))
        keys, lengths, out = [], [], None
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, bounds = table.values(block)
                out = out or store.open_output_stream(own + ".ids")
                out.write(np.insert(ids.astype(width), bounds[1:], end_id).tobytes())
                lengths.append(np.diff(bounds) + 1)
            keys.append(batch.column("id").to_numpy())
        if out is None:
            return
        out.close()
        keys, lengths = np.concatenate(keys), np.concatenate(lengths)
        index = key_index.KeyIndex.build(keys).arrays() | {"lengths": lengths}
        with store.open_output_stream(own + ".index") as file:
            file.write(key_index.to_bytes(index))
        for kind in (".ids", ".index"):
            _put(store, own + kind, final + kind)
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int64()), "first_key": keys[:1], "last_key": keys[-1:],
                                          "documents": [len(keys)], "ids": lengths.sum(keepdims=True),
                                          "id_bytes": pa.array([width.itemsize], pa.int64())})

    schema = "shard long, first_key long, last_key long, documents long, ids long, id_bytes long"
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/shards")


def read_token_files(keys: DataFrame, folder: str, id: str = "doc_id") -> DataFrame:
    """Look up documents by key: ``id``, ``start`` and ``ids``, one row per stored document.

    ``start`` counts the ids of all documents before it in the folder;
    ``ids`` holds unsigned 32-bit little-endian numbers. Keys that the folder
    lacks give no row, and a key asked for twice is read once.
    """
    spark = keys.sparkSession
    shards = spark.read.parquet(f"{folder}/shards").orderBy("shard").toPandas()
    numbers, lasts = shards["shard"].to_numpy(), shards["last_key"].to_numpy()
    starts = dict(zip(numbers.tolist(), (shards["ids"].cumsum() - shards["ids"]).tolist()))
    widths = dict(zip(numbers.tolist(), [f"<u{n}" for n in shards["id_bytes"]]))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("id").to_numpy()
            at = np.searchsorted(lasts, wanted)
            wanted, at = wanted[at < len(lasts)], at[at < len(lasts)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers[at]), pa.array(wanted)], ["shard", "id"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for rows in runs_of_rows(batches, ["shard"]):
            shard, wanted = rows["shard"][0].as_py(), rows["id"].to_numpy()
            with store.open_input_stream(f"{root}/{shard:07d}.index") as file:
                arrays = key_index.from_bytes(file.read())
            ends = np.cumsum(arrays["lengths"])
            places, records = key_index.KeyIndex.from_arrays(arrays).find(wanted)
            order = np.argsort(records)
            places, records = places[order], records[order]
            parts = np.searchsorted(np.cumsum(arrays["lengths"][records]), np.arange(0, ends[-1], BATCH_IDS))
            width = np.dtype(widths[shard])
            with store.open_input_file(f"{root}/{shard:07d}.ids") as file:
                for a, b in zip(parts, [*parts[1:], len(records)]):
                    if a == b:
                        continue
                    begins, sizes = (ends - arrays["lengths"])[records[a:b]], arrays["lengths"][records[a:b]]
                    ids = [np.frombuffer(file.read_at(int(n) * width.itemsize, int(s) * width.itemsize), width)
                           .astype("<u4").tobytes() for s, n in zip(begins, sizes)]
                    yield pa.RecordBatch.from_arrays([pa.array(wanted[places[a:b]]), pa.array(starts[shard] + begins),
                                                      pa.array(ids, pa.binary())], ["id", "start", "ids"])

    asked = keys.select(F.coalesce(F.col(id).cast("long"), F.lit(NULL_KEY)).alias("id")).distinct()
    found = (asked.mapInArrow(route, "shard long, id long").repartition(max(1, len(shards)), "shard")
             .sortWithinPartitions("shard", "id").mapInArrow(read, "id long, start long, ids binary"))
    return found.select(F.when(F.col("id") != NULL_KEY, F.col("id")).alias(id), "start", "ids")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json",
                         tokenizer_folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Write the ids of all documents to token files and read every document back by its key."""
    docs = read_table(spark, folder, "documents")
    target = work_path(spark, "token_files")
    write_token_files(docs, target, tokenizer_text(tokenizer, tokenizer_folder), end_id)
    found = read_token_files(docs, target)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
