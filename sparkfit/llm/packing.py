"""Documents packed into fixed-length sequences along a space-filling curve.

Each document's tokens are hashed into a vector and projected to three
dimensions. Its place on the Hilbert curve through that space becomes its
sort key, so documents with similar words lie near each other. All documents
are laid end to end in this order and cut at every full sequence: only the
last sequence needs padding, and each sequence holds related texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.text_batches import mixed, text_blocks
from sparkfit.llm.tokenizing import encoder, id_type, tokenizer_text
from sparkfit.operators.scan import ordered_scan
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table
from sparkfit.sources.tables import read_table

DIMENSIONS = 3
BITS = 16
BUCKETS = 1024
# Mean coordinates of documents spread over about this width around zero.
WIDTH = 0.1


def token_directions(size: int) -> np.ndarray:
    """Where each token id points: its signed hash bucket, projected to the curve's dimensions."""
    hashes = mixed(np.arange(1, size + 1, dtype=np.uint64))
    buckets = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    signs = 1.0 - 2.0 * (hashes >> np.uint64(63)).astype(np.float64)
    return buckets[(hashes % np.uint64(BUCKETS)).astype(np.int64)] * signs[:, None]


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of cells with whole coordinates below 2^bits (one row each).

    Follows Skilling's transposed form ("Programming the Hilbert curve", 2004):
    undo each level's rotation, Gray-code the axes, then interleave their bits.
    """
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(axes)):
            high = (axes[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> level & 1
    return key


def encode_along_curve(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Token ids of (id, text) rows with the document's place on the curve and a number unique to the row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder(tokenizer_json)
        directions = token_directions(1 << 16)
        width = np.promote_types(table.dtype, id_type(end_id + 1))
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, bounds = table.values(block)
                moved = directions[ids.astype(np.int64) % len(directions)]
                sums = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(moved, axis=0)])
                means = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]
                cells = np.floor((0.5 + np.arctan(means / WIDTH) / np.pi) * (1 << BITS))
                ids = np.insert(ids.astype(width), bounds[1:], end_id)
                bounds = (bounds + np.arange(len(bounds))) * ids.dtype.itemsize
                payload = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, block.rows), pa.array(np.arange(row, row + block.rows)),
                     pa.array(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))), pa.array(np.diff(bounds) // ids.dtype.itemsize),
                     pa.array([payload[a:b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    ["id", "row", "place", "tokens", "ids"])
                row += block.rows

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {kind}, row long, place long, tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048, id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``length`` tokens.

    Returns one row per piece: ``id``, ``start`` (the document's tokens before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``ids`` (unsigned 32-bit little-endian numbers). Nulls and
    empty texts are packed as ``end_id`` alone. Rows that repeat an id are
    packed as documents of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    encoded = write_table(encode_along_curve(rows, tokenizer_json, end_id), work_path(spark, "packing"))
    order = encoded.select("row", "place", "tokens", F.lit(0).alias("curve"))
    ends = ordered_scan(order, "curve", ["place", "row"], sums={"end": F.col("tokens")})
    placed = encoded.drop("place").join(ends.select("row", (F.col("end") - F.col("tokens")).alias("begin")), "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, begin = batch.column("tokens").to_numpy(), batch.column("begin").to_numpy()
            first = begin // length
            pieces = (begin + tokens - 1) // length - first + 1
            owner = np.repeat(np.arange(len(tokens)), pieces)
            sequence = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length, begin[owner]) - begin[owner]
            stop = np.minimum((sequence + 1) * length - begin[owner], tokens[owner])
            payload = batch.column("ids")
            held = [np.frombuffer(p.as_buffer(), f"<u{len(p.as_buffer()) // n}") for p, n in zip(payload, tokens.tolist())]
            ids = [held[k][a:b].astype("<u4").tobytes() for k, a, b in zip(owner.tolist(), start.tolist(), stop.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(start), pa.array(stop - start), pa.array(tokens[owner]),
                 pa.array(sequence), pa.array((begin[owner] + start) % length), pa.array(ids, pa.binary())],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    schema = (f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")
    return placed.mapInArrow(cut, schema).withColumnRenamed("id", id)


def document_packing(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json",
                     tokenizer_folder: str | None = None, end_id: int = 1) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_text(tokenizer, tokenizer_folder), end_id)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
