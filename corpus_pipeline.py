"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, stored as
Parquet, and returns those that it keeps itself; the last one returns the
pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfit.llm.decontamination import without_benchmark
from sparkfit.llm.packing import pack_documents
from sparkfit.llm.quality_rules import keep_good_texts
from sparkfit.llm.similarity_join import keep_one_of_each
from sparkfit.llm.tokenizing import tokenizer_text
from sparkfit.llm.toxicity import fit_severity, score_severity
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table
from sparkfit.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return keep_good_texts(docs)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that aren't toxic by a model of all labelled documents."""
    model = fit_severity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return score_severity(docs, model).where("not toxic").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def pack_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return pack_documents(docs, tokenizer_text(TOKENIZER), END_ID)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("toxicity", drop_toxic_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; every stage's result is stored."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), work_path(spark, "pipeline"))
    return docs
