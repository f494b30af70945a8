"""Arrow-batched pandas UDFs for the few functions Spark SQL lacks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from sparkfit.functions.special import beta_ppf, hypergeometric_cdf


@pandas_udf(T.DoubleType())
def _beta_quantile(p: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    ok = a.notna() & b.notna() & p.notna()
    out = pd.Series(float("nan"), index=a.index)
    if ok.any():
        out[ok] = beta_ppf(p[ok].to_numpy(float), a[ok].to_numpy(float), b[ok].to_numpy(float))
    return out


def beta_quantile(p: float, alpha: Column, beta: Column) -> Column:
    """Quantile ``p`` of Beta(alpha, beta), evaluated a batch of rows at a time."""
    return _beta_quantile(F.lit(float(p)), alpha, beta)


@pandas_udf(T.DoubleType())
def hypergeometric_tail(x: pd.Series, total: pd.Series, marked: pd.Series, drawn: pd.Series) -> pd.Series:
    """Probability of at most ``x`` marked ones among ``drawn`` of ``total``; no argument may be NULL."""
    return pd.Series([hypergeometric_cdf(*map(int, row)) for row in zip(x, total, marked, drawn)], dtype=float)


def beta_posterior_columns(s: Column, n: Column) -> list[Column]:
    """Flat-prior posterior of a success rate: Beta(s+1, n−s+1) summaries."""
    alpha = (s + F.lit(1)).cast("double")
    beta = (n - s + F.lit(1)).cast("double")
    total = alpha + beta
    return [alpha.alias("alpha"), beta.alias("beta"), (alpha / total).alias("mean"),
            F.sqrt(alpha * beta / (total * total * (total + F.lit(1.0)))).alias("sd"),
            beta_quantile(0.025, alpha, beta).alias("q025"), beta_quantile(0.975, alpha, beta).alias("q975")]
