"""Readers for the measurement tables, each with a declared schema.

Declaring the schema avoids a footer-inference pass over every file and
fails fast when a file drifts from the expected types. Every reader takes
the folder that holds the tables; nothing here names a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

SERIES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("series_code", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("resolution", T.DoubleType()),
    T.StructField("run_threshold", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("opened_at", T.TimestampType()),
])

PAIRS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("coords", T.ArrayType(T.DoubleType())),
])

DESIGN_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("study_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("outcome", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

TERM_TALLIES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("section", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("n", T.IntegerType()),
])

NOTICE_TALLIES = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("section", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("n", T.IntegerType()),
])

TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("unit_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("success", T.IntegerType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("toxic", T.IntegerType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "readings": READINGS,
    "series": SERIES,
    "sites": SITES,
    "pairs": PAIRS,
    "points": POINTS,
    "design_rows": DESIGN_ROWS,
    "term_tallies": TERM_TALLIES,
    "notice_tallies": NOTICE_TALLIES,
    "trials": TRIALS,
    "events": EVENTS,
    "documents": DOCUMENTS,
    "labels": LABELS,
    "embeddings": EMBEDDINGS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
