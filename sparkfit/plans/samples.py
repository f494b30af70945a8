"""Clean samples that several jobs share.

Every reading, trial and event is counted once: re-deliveries are exact
copies, so a ``dropDuplicates`` on the id after projecting the needed
columns removes them with one hash aggregate (partial aggregation first, so
the shuffle carries at most one row per id per task). Filters that only
look at one row run before the de-duplication so that they reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.columns import is_finite
from sparkfit.sources.tables import read_table


def distinct_readings(spark: SparkSession, folder: str, series_id: int | None = None,
                      cols=("reading_id", "series_id", "taken_at", "loaded_at", "value", "note")) -> DataFrame:
    """All readings, one row per reading_id, columns as delivered."""
    df = read_table(spark, folder, "readings")
    if series_id is not None:
        df = df.where(F.col("series_id") == F.lit(series_id))
    return df.select(*cols).dropDuplicates(["reading_id"])


def valid_readings(spark: SparkSession, folder: str, series_id: int | None = None,
                   cols=("reading_id", "series_id", "value"), series: DataFrame | None = None) -> DataFrame:
    """Readings with a non-null finite value, one row per reading_id; with ``series``, only of the series in that table."""
    df = read_table(spark, folder, "readings")
    if series_id is not None:
        df = df.where(F.col("series_id") == F.lit(series_id))
    if series is not None:
        df = df.join(series.select("series_id"), "series_id", "left_semi")
    return df.where(is_finite("value")).select(*cols).dropDuplicates(["reading_id"])


def distinct_events(spark: SparkSession, folder: str, cols=None) -> DataFrame:
    """Events, one row per event_id: of rows that differ, the first by time, user, type, value and properties."""
    df = read_table(spark, folder, "events")
    order = ["ts", "user_id", "event_type", "value"] + ([] if cols and "props" not in cols else ["props"])
    first = df.groupBy("event_id").agg(F.min(F.struct(*order)).alias("first")).select("event_id", "first.*")
    return first.select(*(cols or df.columns))


def distinct_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Trials, one row per trial_id."""
    return read_table(spark, folder, "trials").select("trial_id", "unit_id", "success").dropDuplicates(["trial_id"])


def usable_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Trials with success 0 or 1, one row per trial_id."""
    df = read_table(spark, folder, "trials").where(F.col("success").isin(0, 1))
    return df.select("trial_id", "unit_id", "success").dropDuplicates(["trial_id"])


def mixture_series(spark: SparkSession, folder: str, family: str) -> DataFrame:
    """Series ids whose declared family equals ``family`` exactly."""
    return read_table(spark, folder, "series").where(F.col("family") == F.lit(family)).select("series_id")
