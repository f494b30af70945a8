"""Building blocks for the streaming jobs.

Sources are file streams with declared schemas, read in file order. A run
takes all files that have arrived as one batch: every batch looks up its keys
among those stored before, so its cost must not be paid once per file. Sinks
are ``foreachBatch`` functions that are idempotent per batch id: batch K
writes only its own folder ``batch=K`` (overwriting it), and checks for
already-stored keys only against batches before K. If the job stops after
writing batch K but before recording it in the checkpoint, the restart
replays batch K and rewrites the same folder, so nothing is lost or
doubled. Keyed state (counts, moments) is kept the same way: one full
version per batch, built from the previous version and the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.sources.tables import SCHEMAS, table_path


def file_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream with its declared schema, all waiting files or ``files_per_trigger`` per micro-batch.

    The source watches the table folder and picks up the table's files by
    name (a table may be one file or a folder of parts).
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  stop_after: int | None = None) -> None:
    """Process everything available now through ``on_batch``, then stop.

    With ``stop_after`` the handler raises after that many batches of this
    run, which stops the query as a crash would.
    """
    seen = {"n": 0}

    def handler(batch: DataFrame, batch_id: int) -> None:
        on_batch(batch, batch_id)
        seen["n"] += 1
        if stop_after is not None and seen["n"] >= stop_after:
            raise RuntimeError("stopped on request")

    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception:
        if stop_after is None:
            raise


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def stored_before(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` under ``root`` (None if none)."""
    if not _exists(spark, root):
        return None
    stored = spark.read.schema(schema).option("basePath", root).parquet(root)
    if "batch" not in stored.columns:
        return None
    return stored.where(F.col("batch") < F.lit(batch_id)).drop("batch")


def append_new_keys(batch: DataFrame, batch_id: int, root: str, *keys: str) -> None:
    """Append the batch's rows whose ``keys`` are not stored yet, once per key; NULL equals NULL."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(keys))
    schema = T.StructType([*batch.schema.fields, T.StructField("batch", T.LongType())])
    earlier = stored_before(spark, root, batch_id, schema)
    if earlier is not None:
        stored = earlier.select(*[F.col(k).alias(f"_{k}") for k in keys])
        fresh = fresh.join(stored, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
    fresh.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything stored under ``root``, without the batch column."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def write_state(state: DataFrame, root: str, batch_id: int) -> None:
    state.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def latest_state(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame | None:
    """The state version written by the newest batch before ``batch_id``."""
    if not _exists(spark, root):
        return None
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    versions = spark.read.schema(full).option("basePath", root).parquet(root).where(F.col("batch") < batch_id)
    last = versions.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    return versions.where(F.col("batch") == last).drop("batch")


def final_state(spark: SparkSession, root: str, schema) -> DataFrame:
    state = latest_state(spark, root, 1 << 62, schema)
    return state if state is not None else spark.createDataFrame([], schema)
