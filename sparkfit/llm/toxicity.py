"""Severity of toxic language by cumulative-link ordinal regression.

A text is described by the words it uses and by their first letters, hashed
into a fixed number of features. One weight per feature serves all severity
grades; ordered thresholds cut the weighted sum into grades:
P(grade ≤ k) = logistic(threshold_k − Σ weights). The expected grade is the
severity that is reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.text_batches import LETTERS, Block, find_words, mixed, text_blocks
from sparkfit.sources.tables import read_table

FEATURE_BITS = 18
# Word beginnings of these lengths in bytes are features beside whole words.
STEM_BYTES = (4, 6)
GRADES = 4
# Labelled documents used for fitting: at most so many toxic ones and as many others.
SAMPLE_PER_CLASS = 6000
PENALTY = 1e-3
# Log ratios from which a feature is used at all, and counts as telling for the grades.
USED, TELLING = 0.7, 1.5
STEPS = 300


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of every different word and word beginning of each text."""
    parts = [find_words(block, LETTERS, fold=True, prefix=size) for size in (None, *STEM_BYTES)]
    rows = parts[0].row_of_each().astype(np.uint64) << np.uint64(FEATURE_BITS)
    # Whole words and beginnings of each length are told apart before their hashes are cut to size.
    pairs = np.unique(np.concatenate([rows | mixed(part.hashes + np.uint64(kind)) >> np.uint64(64 - FEATURE_BITS)
                                      for kind, part in enumerate(parts)]))
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def grade_chances(self, sums: np.ndarray) -> np.ndarray:
        """Probability of each grade for the weighted sums of texts."""
        below = 1 / (1 + np.exp(np.clip(sums[:, None] - self.thresholds, -50, 50)))
        return np.diff(np.hstack([np.zeros((len(sums), 1)), below, np.ones((len(sums), 1))]), axis=1)


def fit_ordinal(rows: np.ndarray, features: np.ndarray, scales: np.ndarray, grades: np.ndarray, weights: np.ndarray,
                grade_count: int) -> SeverityModel:
    """Fit shared weights and ordered thresholds by Adam steps on the penalised likelihood.

    ``scales`` hold the value of each feature where a text has it, ``weights``
    how many documents each row stands for. The lowest
    threshold and the logarithms of the gaps to the next ones are free, which
    keeps the thresholds in order.
    """
    size, total, feature_count = len(grades), weights.sum(), len(scales)
    free = np.concatenate([np.zeros(feature_count), [0.0], np.zeros(grade_count - 2)])
    mean, spread = np.zeros_like(free), np.zeros_like(free)
    index = np.arange(size)
    for step in range(1, STEPS + 1):
        gaps = np.exp(free[feature_count + 1:])
        thresholds = free[feature_count] + np.concatenate([[0.0], np.cumsum(gaps)])
        sums = np.bincount(rows, (free[:feature_count] * scales)[features], minlength=size)
        below = 1 / (1 + np.exp(np.clip(sums[:, None] - thresholds, -50, 50)))
        edge = np.hstack([np.zeros((size, 1)), below, np.ones((size, 1))])
        slope = edge * (1 - edge)
        chance = np.maximum(edge[index, grades + 1] - edge[index, grades], 1e-12)
        by_threshold = np.zeros((size, grade_count + 1))
        by_threshold[index, grades + 1] += slope[index, grades + 1] / chance
        by_threshold[index, grades] -= slope[index, grades] / chance
        by_threshold *= -(weights / total)[:, None]
        moved = by_threshold[:, 1:-1].sum(axis=0)
        later = np.cumsum(moved[::-1])[::-1]
        gradient = np.concatenate([scales * np.bincount(features, -by_threshold.sum(axis=1)[rows], minlength=feature_count)
                                   + PENALTY * free[:feature_count], later[:1], later[1:] * gaps])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        free = free - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return SeverityModel(free[:feature_count] * scales, thresholds)


def log_ratios(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much more often toxic texts have each feature than others do, as a smoothed logarithm."""
    size, least = 1 << FEATURE_BITS, 1 / max(toxic.sum(), 1)
    bad = np.bincount(features, toxic[rows], minlength=size) / max(toxic.sum(), 1)
    good = np.bincount(features, 1 - toxic[rows], minlength=size) / max((1 - toxic).sum(), 1)
    return np.log((bad + least) / (good + least))


def grade_toxic(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Severity grades where labels only say toxic or not: 0, or 1 to 3 by thirds of telling features."""
    counts = np.bincount(rows, (ratios > TELLING)[features], minlength=len(toxic))
    thirds = np.quantile(counts[toxic == 1], [1 / 3, 2 / 3])
    return np.where(toxic == 1, 1 + np.searchsorted(thirds, counts), 0).astype(np.int64)


def labelled_sample(labelled: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` documents with each label (0 or 1), the same ones at every run.

    ``weight`` tells how many labelled documents each one stands for.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    parts = [labelled.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
             .withColumn("weight", F.lit(max(1.0, counts.get(label, 0) / per_class))) for label in (0, 1)]
    return parts[0].unionByName(parts[1])


def fit_severity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                 per_class: int = SAMPLE_PER_CLASS) -> SeverityModel:
    """Learn severity grades from documents labelled toxic (1) or not (0).

    Rows with other labels or without a text that can be found are left out.
    Without toxic examples every text gets severity zero.
    """
    marks = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").distinct()
    sample = labelled_sample(marks, per_class)
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    # The sample is bounded by twice per_class rows of three numbers.
    chosen = texts.join(F.broadcast(sample), "id").select("label", "weight", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows, features = text_features(block)
                cuts = np.searchsorted(rows, np.arange(block.rows + 1))
                found = [features[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([part.column("label"), part.column("weight"), pa.array(found, pa.binary())],
                                                 ["label", "weight", "features"])

    table = chosen.mapInArrow(describe, "label int, weight double, features binary").toArrow()
    toxic = table["label"].to_numpy().astype(np.int64)
    size = 1 << FEATURE_BITS
    if not toxic.any():
        return SeverityModel(np.zeros(size), np.full(GRADES - 1, 50.0))
    found = [np.frombuffer(b, "<u4") for b in table["features"].to_pylist()]
    rows, features = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found).astype(np.int64)
    ratios = log_ratios(rows, features, toxic)
    grades = grade_toxic(rows, features, toxic, ratios)
    # Features of fewer than three sampled texts would only be learnt by heart.
    kept = np.flatnonzero(np.bincount(features, minlength=size) * (np.abs(ratios) > USED) >= 3)
    number = np.full(size, -1)
    number[kept] = np.arange(len(kept))
    known = number[features] >= 0
    model = fit_ordinal(rows[known], number[features[known]], ratios[kept], grades, table["weight"].to_numpy(), GRADES)
    weights = np.zeros(size)
    weights[kept] = model.weights
    return SeverityModel(weights, model.thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Each document as ``row`` with ``severity`` (expected grade), ``toxic_chance`` and ``toxic``.

    Null and empty texts have no features and count as not toxic.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    schema = rows.select("row").schema.add("severity", "double").add("toxic_chance", "double").add("toxic", "boolean")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found, features = text_features(block)
                chances = model.grade_chances(np.bincount(found, model.weights[features], minlength=block.rows))
                toxic = (1 - chances[:, 0]) * (np.bincount(found, minlength=block.rows) > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(block.first, block.rows), pa.array(chances @ np.arange(chances.shape[1])),
                     pa.array(toxic), pa.array(toxic >= 0.5)], ["row", "severity", "toxic_chance", "toxic"])

    return rows.mapInArrow(score, schema)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxic severity of every document, learnt from the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_severity(docs.select("doc_id", "text"), fit_severity(docs, labels))
    return scored.select("row.doc_id", "severity", "toxic_chance", "toxic")
