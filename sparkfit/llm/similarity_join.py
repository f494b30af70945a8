"""Near-duplicate texts: a Jaccard join on word runs with Bayesian pruning.

Texts with equal sets of five-word runs form one entry. Entries that agree
on a band of MinHash values meet in a bucket, where more and more of their
values are compared; a pair is dropped as soon as its similarity is almost
certainly below the threshold. The pairs that survive tie entries into
neighbourhoods, and within each of those all pairs are checked exactly on
the texts. Large buckets and neighbourhoods are split into blocks that are
compared two by two, and only counts and ties leave a task, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.components import connected_components
from sparkfit.llm.text_batches import Block, find_words, mixed, run_hashes, runs_of_rows, text_blocks
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_numbered, write_table
from sparkfit.sources.tables import read_table

RUN = 5
SIMILARITY = 0.8
# Two texts at the threshold share no band with a chance of 3 in a million.
BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
STEP = 16
TOLERANCE = 1e-6
# Entries of a bucket or neighbourhood that one task compares with as many others.
BLOCK = 512

_rng = np.random.default_rng(99)
_FACTORS = _rng.integers(0, 2**31, HASHES, dtype=np.int64).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.int64).astype(np.uint32)


def run_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of five-word runs as sorted hashes, and where each set starts.

    A text of one to four words has one run, the whole text.
    """
    words = find_words(block)
    rows, counts = words.row_of_each(), np.diff(words.rows)
    runs = run_hashes(words.hashes, RUN)
    whole = rows[:len(runs)] == rows[RUN - 1:] if len(runs) else np.zeros(0, bool)
    values, owners = [runs[whole]], [rows[:len(runs)][whole]]
    for size in range(1, RUN):
        short = np.flatnonzero(counts == size)
        values.append(run_hashes(words.hashes, size)[words.rows[:-1][short]] if len(short) else np.zeros(0, np.uint64))
        owners.append(short)
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(block.rows + 1))


def min_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each set, one row per set; empty sets have zeros."""
    out = np.zeros((len(bounds) - 1, HASHES), dtype=np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        short = (values >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            out[full, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], bounds[full])
    return out


def set_keys(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums that tell different sets apart."""
    keys = []
    for salt in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values + np.uint64(salt)), dtype=np.uint64)])
        keys.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return keys


def least_matches(similarity: float, tolerance: float) -> list[int]:
    """For each number of compared values, the fewest matches that keep a pair.

    With a flat prior, a pair with m of n matches reaches the similarity t
    with the chance that n + 1 draws of chance t succeed at most m times.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def tie(roots: np.ndarray, members: np.ndarray) -> None:
    """Give everything that is tied to ``members`` their least root."""
    joined = np.unique(roots[members])
    if len(joined) > 1:
        roots[np.isin(roots, joined)] = joined[0]


def tie_alike(signatures: np.ndarray, sides: np.ndarray, least: list[int]) -> np.ndarray:
    """Root of each entry after tying those whose MinHash values agree often enough.

    ``sides`` has two different values if only pairs across them are wanted.
    """
    roots = np.arange(len(signatures))
    across = sides[0] != sides[-1]
    for i in range(len(signatures) - 1):
        left = np.arange(i + 1, len(signatures))
        left = left[(roots[left] != roots[i]) & (~across | (sides[left] != sides[i]))]
        matches = np.zeros(len(left), dtype=np.int64)
        for k, needed in enumerate(least):
            if not len(left):
                break
            part = slice(k * STEP, (k + 1) * STEP)
            matches = matches + (signatures[left, part] == signatures[i, part]).sum(axis=1)
            left, matches = left[matches >= needed], matches[matches >= needed]
        if len(left):
            tie(roots, np.append(left, i))
    return roots


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of incidence matrices."""
    sizes = np.array([len(s) for s in sets])
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = counts > 1
    number = np.cumsum(common) - 1
    keep = common[place]
    owner, place = owner[keep], number[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(common.sum()), 2048):
        a, b = np.searchsorted(place, [low, low + 2048])
        incidence = np.zeros((len(sets), 2048), dtype=np.float32)
        incidence[owner[a:b], place[a:b] - low] = 1
        shared += incidence @ incidence.T
    return shared


def exact_links(sets: list[np.ndarray], sides: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs reach the similarity; no entry is linked to itself."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    shared = shared_counts(sets).astype(np.float64)
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
    np.fill_diagonal(linked, False)
    return linked & (sides[:, None] != sides) if sides[0] != sides[-1] else linked


def in_blocks(rows: DataFrame, group: str, size: str, node: str = "node") -> DataFrame:
    """Repeat rows so that every pair of a group's rows meets once under (group, low, high).

    Groups are cut into blocks by a hash of the node; ``side`` is the row's own block.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(node), blocks).cast("int")
    rows = rows.withColumn("side", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other", size)
    return rows.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", "side")


def describe_sets(docs: DataFrame) -> DataFrame:
    """Key, size and MinHash values of the run set of each (id, text) row, numbered by ``row``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                values, bounds = run_sets(block)
                signatures = min_hashes(values, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, block.rows), pa.array(np.arange(row, row + block.rows)),
                     *map(pa.array, set_keys(values, bounds)), pa.array(np.diff(bounds)),
                     pa.array([s.tobytes() for s in signatures], pa.binary())], ["id", "row", "key", "check", "runs", "signature"])
                row += block.rows

    return docs.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, row long, key long, check long, "
                                     "runs long, signature binary")


def candidate_links(entries: DataFrame, similarity: float) -> DataFrame:
    """Ties between (node, signature) rows that may reach the similarity, as (node, parent)."""
    least = least_matches(similarity, TOLERANCE)

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(batch.num_rows, BANDS, BAND_ROWS)
                keys = band_keys(found.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch.column("node").to_numpy(), BANDS))],
                                                 ["band", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_rows(batches, ["band", "low", "high"]):
            nodes = rows["node"].to_numpy()
            signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
            roots = tie_alike(signatures, rows["side"].to_numpy(), least)
            tied = np.flatnonzero(roots != np.arange(len(roots)))
            if len(tied):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[roots[tied]])], ["node", "parent"])

    keyed = write_table(entries.mapInArrow(bands, "band long, node long"), work_path(entries.sparkSession, "similarity"))
    # Buckets of several bands often hold the same entries; one of them is enough.
    full = keyed.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")).where("size > 1")
    full = full.groupBy("size", "members").agg(F.min("band").alias("band")).select("band", "size")
    met = in_blocks(keyed.join(full, "band").join(entries, "node"), "band", "size")
    return met.mapInArrow(compare, "node long, parent long").distinct()


def band_keys(found: np.ndarray) -> np.ndarray:
    """One hash per band of each entry, different for equal values in different bands."""
    keys = np.broadcast_to(np.arange(1, found.shape[1] + 1, dtype=np.uint64), found.shape[:2])
    for k in range(found.shape[2]):
        keys = mixed(keys ^ found[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
    return keys


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``id``, ``class_id``, ``n_links`` and ``n_copies``.

    ``n_links`` counts the other documents whose five-word runs reach the
    Jaccard ``similarity``, ``n_copies`` those among them with equal runs.
    Documents tied by such links, directly or through others, share a
    ``class_id``, the least id among them. Texts without a word, nulls
    included, are copies of each other. Rows that repeat an id are documents
    of their own; nulls have no part in the least id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    described = write_table(describe_sets(rows), work_path(spark, "similarity"))
    sets = described.groupBy("key", "check").agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.min("id").alias("first"))
    sets = write_table(sets, work_path(spark, "similarity"))
    entries = described.where("runs > 0").join(sets.select(F.col("node").alias("row")), "row", "left_semi")
    entries = write_table(entries.select(F.col("row").alias("node"), "signature"), work_path(spark, "similarity"))
    near = connected_components(write_table(candidate_links(entries, similarity), work_path(spark, "similarity")))
    sizes = near.groupBy("component").agg(F.count("*").alias("size"))
    near = near.join(sizes, "component").join(sets.select("node", "key", "check", "copies"), "node")
    owners = described.select(F.col("row").alias("node"), F.col("id").alias("owner")).join(near, "node")
    texts = rows.join(owners, rows["id"].eqNullSafe(owners["owner"])).drop("id", "owner")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in runs_of_rows(batches, ["component", "low", "high"]):
            found = found.combine_chunks()
            nodes, sides, copies = (found[c].to_numpy() for c in ("node", "side", "copies"))
            keys = np.column_stack([found["key"].to_numpy(), found["check"].to_numpy()])
            sets_found, own = [], []
            for block in text_blocks(found["text"].chunk(0)):
                values, bounds = run_sets(block)
                sets_found += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                own.append(np.column_stack(set_keys(values, bounds)))
            # Where ids repeat, other texts of the same id come along; and equal ones more than once.
            right = np.flatnonzero((np.concatenate(own) == keys).all(axis=1))
            right = right[np.sort(np.unique(nodes[right], return_index=True)[1])]
            if len(right) < 2:
                continue
            linked = exact_links([sets_found[k] for k in right], sides[right], similarity)
            roots = np.arange(len(right))
            for k in range(len(right)):
                if linked[k].any():
                    tie(roots, np.append(np.flatnonzero(linked[k]), k))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[right]), pa.array(nodes[right][roots]), pa.array((linked @ copies[right]).astype(np.int64))],
                                             ["node", "parent", "links"])

    checked = in_blocks(texts, "component", "size").mapInArrow(verify, "node long, parent long, links long")
    checked = write_table(checked, work_path(spark, "similarity"))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(checked.select("node", "parent"))
    named = sets.join(classes, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first").alias("class_id"))
    named = named.join(least, "component").select("key", "check", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"))
    return described.select("id", "key", "check").join(named, ["key", "check"]).select(
        F.col("id").alias(id), "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), (F.col("copies") - 1).alias("n_copies"))


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that nearly repeat another: of each class one with the least id stays.

    Rows are told apart by numbers of their own, so ids may be null or repeat;
    a null id stays only where its class has no other.
    """
    numbered = write_numbered(docs, work_path(docs.sparkSession, "similarity"))
    found = near_duplicates(numbered, "number", f"row.{text}", similarity).select("number", "class_id")
    ids = numbered.select("number", F.col(f"row.{id}").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "number"))
    kept = found.join(ids, "number").groupBy("class_id").agg(first.alias("first")).select("first.number")
    kept = write_table(kept, work_path(docs.sparkSession, "similarity"))
    return numbered.join(kept, "number", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
