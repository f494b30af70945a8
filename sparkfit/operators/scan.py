"""Running sums, counts and maxima in order within keys, without one task per key.

A window over ``partitionBy(key).orderBy(...)`` puts every row of a key in
one task, which fails when one key holds a large share of the table. Here
rows are range-partitioned on (key, order) instead, so a large key spreads
over many partitions; windows run within (key, partition) and each
partition's totals per key become offsets for the partitions after it.
The offsets table has one row per (key, partition) pair that occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.session import checkpoint_root


def ordered_scan(df: DataFrame, key: str, order: Sequence[Column | str], sums: dict | None = None,
                 maxes: dict | None = None, count: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add inclusive running aggregates per ``key`` in ``order``.

    ``sums`` and ``maxes`` map output names to columns; ``count`` names a
    1-based row position. Ties in ``order`` must be broken by the caller.
    """
    sums = sums or {}
    maxes = maxes or {}
    spark = df.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    base = df
    for name, c in {**sums, **maxes}.items():
        base = base.withColumn(f"_v_{name}", c)
    # The partition id must be the same in the window branch and the totals
    # branch, so the range-partitioned rows are checkpointed once (a reliable
    # checkpoint, which also survives the loss of an executor).
    checkpoint_root(spark)
    ranged = (base.repartitionByRange(parts, F.col(key), *order).withColumn("_p", F.spark_partition_id())
              .checkpoint(eager=True))
    w = Window.partitionBy(key, "_p").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(w))
    for name in maxes:
        local = local.withColumn(f"_l_{name}", F.max(f"_v_{name}").over(w))
    if count:
        local = local.withColumn("_l_count", F.count(F.lit(1)).over(w))
    totals_aggs = ([F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]
                   + [F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes]
                   + ([F.count(F.lit(1)).alias("_t_count")] if count else []))
    totals = ranged.groupBy(key, "_p").agg(*totals_aggs)
    before = Window.partitionBy(key).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, "_p",
        *[F.sum(f"_t_{n}").over(before).alias(f"_o_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(before).alias(f"_o_{n}") for n in maxes],
        *([F.sum("_t_count").over(before).alias("_o_count")] if count else []))
    joined = local.join(offsets, [key, "_p"], "left")
    out = joined
    for n in sums:
        out = out.withColumn(n, F.coalesce(F.col(f"_o_{n}") + F.col(f"_l_{n}"), F.col(f"_l_{n}")))
    for n in maxes:
        out = out.withColumn(n, F.coalesce(F.greatest(F.col(f"_o_{n}"), F.col(f"_l_{n}")), F.col(f"_l_{n}")))
    if count:
        out = out.withColumn(count, F.coalesce(F.col("_o_count"), F.lit(0)) + F.col("_l_count"))
    drop = [c for c in out.columns if c.startswith(("_v_", "_l_", "_o_")) or c == "_p"]
    return out.drop(*drop)
