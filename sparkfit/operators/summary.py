"""Moment summaries, second-moment matrices, expectations and value counts.

All are single hash aggregates: partial aggregation runs inside each task
before the shuffle, so a key holding a third of the rows sends one partial
row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.functions.columns import is_finite


def moment_columns(x: Column) -> list[Column]:
    return [F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var_pop"),
            F.var_samp(x).alias("var_samp"), F.stddev_pop(x).alias("sd_pop")]


def moments(df: DataFrame, col: str, by: Sequence[str] = (), with_total: bool = False) -> DataFrame:
    """Count, mean, population and sample variance and population sd of the
    finite values of ``col``, per group.

    ``var_samp`` is NULL for a one-row group. ``with_total`` adds a row with
    NULL group columns over all rows (a rollup, computed in the same scan);
    rows with a NULL group then count in that total only.
    """
    x = F.col(col)
    sample = df.where(is_finite(x))
    if not by:
        return sample.agg(*moment_columns(x))
    if not with_total:
        return sample.groupBy(*by).agg(*moment_columns(x))
    out = sample.rollup(*by).agg(*moment_columns(x), F.grouping_id().alias("_level"))
    named = F.col("_level") == 0
    for key in by:
        named = named & F.col(key).isNotNull()
    return out.where(named | (F.col("_level") == 2 ** len(by) - 1)).drop("_level")


def second_moments_xy(df: DataFrame, x: str, y: str, by: str | None = None) -> DataFrame:
    """Uncentred second moments of (x, y) as a long table ``(by), i, j, n, value``.

    With ``by`` the result has one block per group plus one with a NULL
    group over all rows.
    """
    sample = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.col(x) * F.col(x)).alias("m00"),
            F.avg(F.col(x) * F.col(y)).alias("m01"), F.avg(F.col(y) * F.col(y)).alias("m11")]
    agg = sample.rollup(by).agg(*aggs) if by else sample.agg(*aggs)
    keys = [by] if by else []
    long = agg.select(*keys, "n", F.explode(F.array(
        F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"), F.col("m00").alias("value")),
        F.struct(F.lit(0).alias("i"), F.lit(1).alias("j"), F.col("m01").alias("value")),
        F.struct(F.lit(1).alias("i"), F.lit(0).alias("j"), F.col("m01").alias("value")),
        F.struct(F.lit(1).alias("i"), F.lit(1).alias("j"), F.col("m11").alias("value")),
    )).alias("e"))
    return long.select(*keys, "e.i", "e.j", "n", "e.value")


def expectations(df: DataFrame, exprs: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Means with standard errors of named row expressions, in one scan.

    Returns ``(by), name, n, mean, std_error`` with std_error = sample sd /
    √n, NULL when n < 2.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, e in exprs.items():
        aggs += [F.avg(e).alias(f"m_{name}"), F.stddev_samp(e).alias(f"s_{name}")]
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    items = [F.struct(F.lit(name).alias("name"), F.col(f"m_{name}").alias("mean"),
                      F.when(F.col("n") >= 2, F.col(f"s_{name}") / F.sqrt(F.col("n"))).alias("std_error"))
             for name in exprs]
    return (agg.select(*by, "n", F.explode(F.array(*items)).alias("e"))
            .select(*by, "e.name", "n", "e.mean", "e.std_error"))


def value_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per value (NULL its own value) with the total rows per group.

    The totals are a second, tiny aggregate over the counts, joined back
    on the group keys; without groups the single total is a literal.
    """
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    if by:
        totals = counts.groupBy(*by).agg(F.sum("n").alias("total"))
        return counts.join(totals, list(by), "inner").select(*by, col, "n", "total")
    counts = counts.persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.select(col, "n", F.lit(total).cast("bigint").alias("total"))
