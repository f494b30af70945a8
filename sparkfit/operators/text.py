"""Term normalisation and consecutive row indexes."""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

MAX_TERM_LENGTH = 100


@pandas_udf(T.StringType())
def _normalise(terms: pd.Series) -> pd.Series:
    return terms.str.normalize("NFC").str.strip().str.lower()


def normalise_terms(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` = NFC form of ``col``, trimmed of white space, lower case.

    Plain ASCII terms take built-in functions; the Python step only works on
    the others.
    """
    plain = F.col(col).rlike(r"^[\x00-\x7F]*$")
    trimmed = F.lower(F.regexp_replace(col, r"^[\x09-\x0D\x1C-\x20]+|[\x09-\x0D\x1C-\x20]+$", ""))
    return df.withColumn(out, F.coalesce(F.when(plain, trimmed), _normalise(F.when(~plain, F.col(col)))))


def clean_tallies(df: DataFrame) -> DataFrame:
    """Tallies with exact repeats removed, normalised terms and positive counts."""
    dedup = df.select("doc_id", "section", "term", "n").distinct()
    normed = normalise_terms(dedup, "term", "norm")
    keep = (F.col("norm").isNotNull() & (F.length("norm") > 0) & (F.length("norm") <= MAX_TERM_LENGTH)
            & F.col("n").isNotNull() & (F.col("n") > 0))
    return normed.where(keep).select("doc_id", "section", F.col("norm").alias("term"), "n")


def consecutive_index(df: DataFrame, col: str, out: str = "row_index") -> DataFrame:
    """Distinct values of ``col`` with their 0-based rank in ascending order.

    Values are range-partitioned and sorted; one pass counts each partition,
    the driver turns the counts (one per partition) into offsets, and a
    second pass numbers rows inside each partition from its offset. No
    single task sees all values.
    """
    spark = df.sparkSession
    values = df.select(col).distinct()
    parts = max(1, spark.sparkContext.defaultParallelism)
    ordered = values.repartitionByRange(parts, col).sortWithinPartitions(col).persist()
    counts = dict(ordered.groupBy(F.spark_partition_id().alias("p")).count().collect())
    offsets, run = {}, 0
    for p in sorted(counts):
        offsets[p] = run
        run += counts[p]
    field = df.schema[col]
    schema = T.StructType([field, T.StructField(out, T.LongType())])

    def number(batches):
        pid = TaskContext.get().partitionId()
        nxt = offsets.get(pid, 0)
        for pdf in batches:
            res = pd.DataFrame({col: pdf[col], out: range(nxt, nxt + len(pdf))})
            nxt += len(pdf)
            yield res

    return ordered.mapInPandas(number, schema)
