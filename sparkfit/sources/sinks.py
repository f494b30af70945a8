"""Sinks: text folders and Parquet tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.session import work_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_lines(df: DataFrame, path: str, ordered: bool = True) -> str:
    """Write a one-column string DataFrame as a text folder.

    With ``ordered`` the rows keep the DataFrame's sort order across the
    part files (range-partitioned writes preserve it part by part).
    """
    df.write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading the written table cuts the lineage: later jobs start from the
    files, not from a recomputation of the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_numbered(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with each row whole in ``row`` beside a ``number`` of its own, and return it read back.

    The numbers are stored, so every later read of a row finds the same one.
    """
    return write_table(df.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), path)


class WorkTables:
    """Tables that a job writes for its own later steps.

    Each write frees its shuffle files at once, where Spark would keep them
    until the driver program next collects garbage, and ``remove`` deletes a
    table that no later step reads. Only tables written here can be removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, {}

    def write(self, df: DataFrame) -> DataFrame:
        path, before = work_path(self.spark, self.name), self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            table = write_table(df, path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        self.paths[id(table)] = table, path
        return table

    def remove(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table))[1])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
