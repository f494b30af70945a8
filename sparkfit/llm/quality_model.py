"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics. Every quality class
gets a mean and a covariance, shrunk towards the covariance of all classes
and a multiple of the identity. A text's score is the probability of the
good class from the difference of the two log densities, whose Mahalanobis
distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.text_batches import Block, find_words, run_hashes, span_hashes, text_blocks
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table
from sparkfit.sources.tables import read_table

POOLED_SHARE = 0.1
IDENTITY_SHARE = 0.02

_SIGNS = {"symbols": b"#*$%&|<>", "shouts": b"!?", "stops": b".,;:", "digits": b"0123456789", "capitals": bytes(range(65, 91)),
          "breaks": b"\n"}
_KINDS = np.zeros((len(_SIGNS), 256), dtype=bool)
for _row, _bytes in zip(_KINDS, _SIGNS.values()):
    _row[list(_bytes)] = True


def repeated_share(hashes: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each row's items that repeat an earlier one of the row."""
    order = np.lexsort((hashes, rows))
    same = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    repeats = np.bincount(rows[order][1:][same], minlength=len(bounds) - 1)
    return repeats / np.maximum(np.diff(bounds), 1)


def text_statistics(block: Block) -> np.ndarray:
    """One row of transformed statistics per text; shares enter as square roots, sizes as logarithms."""
    words = find_words(block)
    rows, counts = words.row_of_each(), np.diff(words.rows)
    least = np.maximum(counts, 1)
    size = np.maximum(np.diff(block.bounds), 1)
    signs = []
    for kind in _KINDS:
        seen = np.concatenate([[0], np.cumsum(kind[block.data])])
        signs.append(np.sqrt(np.diff(seen[block.bounds]) / size))
    lengths = np.bincount(rows, words.ends - words.starts, minlength=block.rows) / least
    neighbours = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    runs = run_hashes(words.hashes, 3)
    whole = rows[:len(runs)] == rows[2:] if len(runs) else np.zeros(0, bool)
    run_rows = rows[:len(runs)][whole]
    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.bounds[:-1][np.diff(block.bounds) > 0], breaks + 1]))
    starts = starts[starts < len(block.data)]
    lines = span_hashes(block.data, starts, np.append(starts[1:], len(block.data)))
    line_rows = np.searchsorted(block.bounds, starts, side="right") - 1
    columns = [np.log1p(counts), np.log(np.maximum(lengths, 1)), *signs,
               np.sqrt(repeated_share(words.hashes, rows, words.rows) / np.log1p(least)),
               np.sqrt(np.bincount(rows[1:][neighbours], minlength=block.rows) / least),
               np.sqrt(repeated_share(runs[whole], run_rows, np.searchsorted(run_rows, np.arange(block.rows + 1)))),
               np.sqrt(repeated_share(lines, line_rows, np.searchsorted(line_rows, np.arange(block.rows + 1))))]
    return np.column_stack(columns)


def describe_texts(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the ``statistics`` of each whole text; null and empty texts have zeros."""
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = text_statistics(block)
                values = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.first, block.rows), values], ["id", "statistics"])

    return rows.mapInArrow(describe, f"id {rows.schema['id'].dataType.simpleString()}, statistics array<double>")


def vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class QualityModel:
    """Log prior, mean, inverse Cholesky factor and log determinant of each class (bad, good)."""

    priors: list[float]
    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    log_sizes: list[float]

    def score(self, found: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        bad, good = (prior - 0.5 * (((found - mean) @ whitener.T) ** 2).sum(axis=1) - size
                     for prior, mean, whitener, size in zip(self.priors, self.means, self.whiteners, self.log_sizes))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_quality(labelled: DataFrame) -> QualityModel | None:
    """Fit the classes to all rows of (``statistics``, ``label``); None if a class has no rows.

    Each task adds up counts, sums and products; only those reach the driver.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, found = batch.column("label").to_numpy(), vectors(batch.column("statistics")) if batch.num_rows else None
            for label in np.unique(labels):
                own = np.column_stack([np.ones((labels == label).sum()), found[labels == label]])
                yield pa.RecordBatch.from_pydict({"label": pa.array([label], pa.int32()), "products": [(own.T @ own).ravel()]})

    parts = labelled.select(F.col("label").cast("int"), "statistics").where("label in (0, 1)").mapInArrow(
        add_up, "label int, products array<double>")
    sums = parts.select("label", F.posexplode("products")).groupBy("label", "pos").agg(F.sum("col").alias("total")).toPandas()
    products = {}
    for label, own in sums.groupby("label"):
        values = own.sort_values("pos")["total"].to_numpy()
        products[label] = values.reshape(int(len(values) ** 0.5), -1)
    if len(products) < 2:
        return None
    counts = [products[k][0, 0] for k in (0, 1)]
    means = [products[k][0, 1:] / n for k, n in zip((0, 1), counts)]
    spreads = [products[k][1:, 1:] / n - np.outer(m, m) for k, n, m in zip((0, 1), counts, means)]
    pooled = sum(n * s for n, s in zip(counts, spreads)) / sum(counts)
    # Variables are measured in units of their pooled spread while shrinking.
    unit = np.sqrt(np.diag(pooled) + 1e-9)
    whiteners, log_sizes = [], []
    for spread in spreads:
        mixed = ((1 - POOLED_SHARE) * spread + POOLED_SHARE * pooled) / np.outer(unit, unit)
        mixed = (1 - IDENTITY_SHARE) * mixed + IDENTITY_SHARE * np.eye(len(unit))
        factor = np.linalg.cholesky(mixed)
        whiteners.append(np.linalg.inv(factor) / unit)
        log_sizes.append(float(np.log(np.diag(factor)).sum()))
    return QualityModel([float(np.log(n / sum(counts))) for n in counts], means, whiteners, log_sizes)


def score_quality(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """Replace ``statistics`` by ``score``, the probability of good quality (½ without a model)."""
    others = [c for c in described.columns if c != "statistics"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(vectors(batch.column("statistics"))) if model and batch.num_rows else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(scores)], [*others, "score"])

    return described.mapInArrow(score, described.drop("statistics").schema.add("score", "double"))


def held_out(id: Column) -> Column:
    """A fixed quarter of the documents, which no label is learnt from."""
    return F.crc32(id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learnt from labelled documents outside the held-out quarter."""
    described = describe_texts(read_table(spark, folder, "documents"))
    described = write_table(described.withColumnRenamed("id", "doc_id"), work_path(spark, "quality"))
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(described, fit_quality(described.join(labels, "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
