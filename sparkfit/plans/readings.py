"""Reading intake: validation counts, the clean table, quarantine and upserts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.columns import INF, is_finite
from sparkfit.operators.summary import value_counts
from sparkfit.plans import samples
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table
from sparkfit.sources.tables import read_table

READING_COLUMNS = ["reading_id", "series_id", "taken_at", "loaded_at", "value", "note"]


def trim_note(note):
    """Strip white space at both ends; an empty note becomes NULL."""
    trimmed = F.regexp_replace(note, r"^\s+|\s+$", "")
    return F.when(F.length(trimmed) > 0, trimmed)


def invalid_reason(value) -> F.Column:
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.isnan(value), F.lit("nan_value"))
            .when(F.abs(value) == F.lit(INF), F.lit("infinite_value")))


def readings_clean(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the clean readings table: one row per reading_id, finite values only."""
    clean = (read_table(spark, folder, "readings").where(is_finite("value"))
             .dropDuplicates(["reading_id"])
             .select("reading_id", "series_id", "taken_at", "loaded_at", "value",
                     trim_note(F.col("note")).alias("note")))
    return write_table(clean, path or work_path(spark, "readings_clean"))


def readings_quarantine(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the readings that cannot enter fits, each with its first failing check."""
    readings = samples.distinct_readings(spark, folder, cols=("reading_id", "series_id", "value"))
    known = read_table(spark, folder, "series").select("series_id", F.lit(True).alias("known"))
    joined = readings.join(known, "series_id", "left")
    reason = F.when(F.col("known").isNull(), F.lit("unknown_series")).otherwise(invalid_reason(F.col("value")))
    out = (joined.select("reading_id", "series_id", "value", reason.alias("reason"))
           .where(F.col("reason").isNotNull()))
    return write_table(out, path or work_path(spark, "readings_quarantine"))


def readings_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: rows delivered, distinct readings, repeats and value and lateness counts."""
    raw = read_table(spark, folder, "readings").select("reading_id", "series_id", "taken_at", "loaded_at", "value")
    per_reading = raw.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("series_id").alias("series_id"),
        F.first("taken_at").alias("taken_at"), F.first("loaded_at").alias("loaded_at"),
        F.first("value").alias("value"))
    v = F.col("value")
    late = F.col("loaded_at") > F.col("taken_at") + F.expr("INTERVAL 1 DAY")
    return per_reading.groupBy("series_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("readings"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        F.count(F.when(is_finite(v), 1)).alias("valid"),
        F.count(F.when(v.isNull(), 1)).alias("null_value"),
        F.count(F.when(F.isnan(v), 1)).alias("nan_value"),
        F.count(F.when(F.abs(v) == F.lit(INF), 1)).alias("infinite_value"),
        F.count(F.when(late, 1)).alias("late"),
        F.min("taken_at").alias("first_taken"), F.max("taken_at").alias("last_taken"))


def count_series_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each value within every count series, with the series total."""
    ids = samples.mixture_series(spark, folder, "count")
    sample = samples.valid_readings(spark, folder).join(ids, "series_id", "left_semi")
    return value_counts(sample, "value", by=["series_id"])


def latest_versions(readings: DataFrame) -> DataFrame:
    """One row per reading_id: the version loaded last."""
    order = ["loaded_at", *[c for c in READING_COLUMNS if c != "loaded_at"]]
    latest = readings.groupBy("reading_id").agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select(*[F.col(f"latest.{c}") for c in READING_COLUMNS])


def merged_versions(spark: SparkSession, state_dir: str) -> tuple[int, str | None, dict[str, str]]:
    """Number and path of the keyed table's newest complete version, and the mark of every batch as last merged."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state_dir)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in files.listStatus(root) if files.exists(root) else []:
        path = status.getPath()
        if path.getName().startswith("through-") and files.exists(path.suffix("/_SUCCESS")):
            # Tables of earlier releases have neither number nor mark: the last batch is the newest, and all are merged again.
            _, batch, _, number, mark = [*path.getName().split("-"), "0", ""][:5]
            found.append((int(number), batch, mark, path.toString()))
    found.sort()
    return found[-1][0] if found else 0, found[-1][3] if found else None, {batch: mark for _, batch, mark, _ in found}


def merge_batches(spark: SparkSession, readings: DataFrame, state_dir: str, unit: str = "month",
                  at_most: int | None = None) -> DataFrame:
    """Merge the load batches that the keyed table lacks, in loaded_at order, and return the table.

    A batch is every reading loaded in one ``unit`` (day, week or month);
    readings without a load time come first. A batch is merged again when its
    readings are no longer those that were merged, so readings may arrive at
    any time and in any order. Each merge writes a new version of the table,
    so a merge that was cut off leaves the last one in force and is done again
    by the next call. ``at_most`` ends the call after so many batches.
    """
    loaded = F.col("loaded_at")
    key = F.coalesce(F.date_format(F.date_trunc(unit, loaded), "yyyyMMdd"), F.lit(""))
    mark = F.concat_ws("x", F.count(F.lit(1)), F.hex(F.bit_xor(F.xxhash64(*readings.columns))))
    batches = sorted(tuple(r) for r in readings.groupBy(key.alias("batch")).agg(mark.alias("mark")).collect())
    number, newest, merged = merged_versions(spark, state_dir)
    table = spark.read.schema(readings.schema).parquet(newest) if newest else readings.limit(0)
    for batch, mark in [b for b in batches if merged.get(b[0]) != b[1]][:at_most]:
        start = F.to_timestamp(F.lit(batch), "yyyyMMdd")
        rows = readings.where((loaded >= start) & (loaded < start + F.expr(f"INTERVAL 1 {unit}")) if batch else loaded.isNull())
        number += 1
        table = write_table(latest_versions(table.unionByName(rows)), f"{state_dir}/through-{batch}-{uuid.uuid4().hex[:8]}-{number:08d}-{mark}")
    return table


def readings_upsert(spark: SparkSession, folder: str, unit: str = "month", state_dir: str | None = None) -> DataFrame:
    """Readings merged batch by batch into a table keyed by reading_id.

    With a ``state_dir`` of an earlier call, only batches with readings that came since are merged.
    """
    readings = read_table(spark, folder, "readings").select(*READING_COLUMNS)
    return merge_batches(spark, readings, state_dir or work_path(spark, "readings_upsert"), unit)


READINGS_VALIDATION_SUMMARY_SQL = """
WITH per_reading AS (
    SELECT reading_id, count(*) AS copies, any_value(series_id) AS series_id,
           any_value(taken_at) AS taken_at, any_value(loaded_at) AS loaded_at, any_value(value) AS value
    FROM readings GROUP BY reading_id
)
SELECT series_id, sum(copies)::BIGINT AS rows, count(*) AS readings, (sum(copies) - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE isfinite(value)) AS valid,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE isnan(value)) AS nan_value,
       count(*) FILTER (WHERE isinf(value)) AS infinite_value,
       count(*) FILTER (WHERE loaded_at > taken_at + INTERVAL 1 DAY) AS late,
       min(taken_at) AS first_taken, max(taken_at) AS last_taken
FROM per_reading GROUP BY series_id
"""

READINGS_QUARANTINE_SQL = """
SELECT r.reading_id, r.series_id, r.value,
       CASE WHEN s.series_id IS NULL THEN 'unknown_series'
            WHEN r.value IS NULL THEN 'null_value'
            WHEN isnan(r.value) THEN 'nan_value'
            WHEN isinf(r.value) THEN 'infinite_value' END AS reason
FROM (SELECT DISTINCT reading_id, series_id, value FROM readings) r
LEFT JOIN series s ON r.series_id = s.series_id
WHERE s.series_id IS NULL OR NOT isfinite(r.value) OR r.value IS NULL
"""

READINGS_CLEAN_SQL = """
SELECT DISTINCT reading_id, series_id, taken_at, loaded_at, value,
       nullif(regexp_replace(note, '^\\s+|\\s+$', '', 'g'), '') AS note
FROM readings WHERE isfinite(value)
"""

COUNT_SERIES_VALUE_COUNTS_SQL = """
WITH v AS (
    SELECT DISTINCT r.reading_id, r.series_id, r.value FROM readings r
    JOIN series s ON r.series_id = s.series_id AND s.family = 'count'
    WHERE isfinite(r.value)
)
SELECT series_id, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY series_id)::BIGINT AS total
FROM v GROUP BY series_id, value
"""

READINGS_UPSERT_SQL = """
SELECT reading_id, series_id, taken_at, loaded_at, value, note
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at DESC) AS rk FROM readings)
WHERE rk = 1
"""
