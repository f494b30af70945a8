"""Two-component normal mixture by expectation-maximisation.

E-step (per row): γ = 1 / (1 + exp(a)) with
a = ln((1−w)σ₁ / (wσ₂)) + ½((x−μ₁)/σ₁)² − ½((x−μ₂)/σ₂)², capped at 700,
the probability that the row belongs to component 1 (weight w).

M-step (per group): n₁ = Σγ, w = n₁/n, μ₁ = Σγx/n₁, σ₁² = Σγ(x−μ₁)²/n₁;
component 2 the same with 1−γ. Sums are taken around the previous means
so that the variance does not suffer cancellation.

The default start is w = ½, μ₁ = mean, μ₂ = mean − 1 and both σ equal to
the population sd. Iteration stops after the first step whose summed
absolute change in μ₁, μ₂, σ₁, σ₂ is at most ``tol``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.columns import is_finite
from sparkfit.operators.iterate import BLOCK_VALUES, COUNT, X, fit_by_group, history_field, record

A_CAP = 700.0
PARAMS = ["weight", "mu1", "sigma1", "mu2", "sigma2"]


def responsibility(x: Column, w, mu1, sigma1, mu2, sigma2) -> Column:
    """γ, the component-1 probability of x, as a built-in expression; it equals w where w is 0 or 1."""
    def c(v):
        return v if isinstance(v, Column) else F.lit(float(v))
    w, mu1, sigma1, mu2, sigma2 = map(c, (w, mu1, sigma1, mu2, sigma2))
    z1 = (x - mu1) / sigma1
    z2 = (x - mu2) / sigma2
    a = F.log(F.try_divide((F.lit(1.0) - w) * sigma1, w * sigma2)) + 0.5 * z1 * z1 - 0.5 * z2 * z2
    a = F.least(a, F.lit(A_CAP))
    return F.when((w <= 0) | (w >= 1), w).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(a)))


def gmm_responsibilities(df: DataFrame, value: str, w: float, mu1: float, sigma1: float,
                         mu2: float, sigma2: float, out: str = "gamma") -> DataFrame:
    """Add ``out`` = γ for every row; NULL when the value is not finite."""
    x = F.col(value)
    return df.withColumn(out, F.when(is_finite(x), responsibility(x, w, mu1, sigma1, mu2, sigma2)))


def _step_terms() -> dict[str, Column]:
    """What an update adds up over the rows: weights of both components and values around their means."""
    x, c = F.col(X), F.col(COUNT)
    g = c * responsibility(x, *[F.col(k) for k in PARAMS])
    h, d1, d2 = c - g, x - F.col("mu1"), x - F.col("mu2")
    return {"s0": g, "s1": g * d1, "s2": g * d1 * d1, "t0": h, "t1": h * d2, "t2": h * d2 * d2}


def _block_terms(x: np.ndarray, c: np.ndarray, p: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The columns of :func:`_step_terms` in NumPy."""
    d1, d2 = x - p["mu1"], x - p["mu2"]
    with np.errstate(all="ignore"):
        odds = np.log((1.0 - p["weight"]) * p["sigma1"] / (p["weight"] * p["sigma2"]))
        a = odds + 0.5 * (d1 / p["sigma1"]) ** 2 - 0.5 * (d2 / p["sigma2"]) ** 2
        g = c / (1.0 + np.exp(np.minimum(a, A_CAP)))
    h = c - g
    return {"s0": g, "s1": g * d1, "s2": g * d1 * d1, "t0": h, "t1": h * d2, "t2": h * d2 * d2}


def _log_density(x: Column) -> Column:
    """ln(w·f₁(x) + (1−w)·f₂(x)); a component without weight adds nothing."""
    def part(w: Column, mu: str, sigma: str) -> Column:
        z = (x - F.col(mu)) / F.col(sigma)
        return F.when(w > 0, F.log(w / F.col(sigma)) - 0.5 * z * z).otherwise(F.lit(float("-inf")))

    a, b = part(F.col("weight"), "mu1", "sigma1"), part(F.lit(1.0) - F.col("weight"), "mu2", "sigma2")
    top = F.greatest(a, b)
    return top + F.log(F.exp(a - top) + F.exp(b - top)) - F.lit(0.5 * np.log(2 * np.pi))


def _step_terms_with_loglik() -> dict[str, Column]:
    return _step_terms() | {"loglik": F.col(COUNT) * _log_density(F.col(X))}


def _block_terms_with_loglik(x: np.ndarray, c: np.ndarray, p: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    with np.errstate(all="ignore"):
        a = np.log(p["weight"] / p["sigma1"]) - 0.5 * ((x - p["mu1"]) / p["sigma1"]) ** 2
        b = np.log((1.0 - p["weight"]) / p["sigma2"]) - 0.5 * ((x - p["mu2"]) / p["sigma2"]) ** 2
        density = np.logaddexp(a, b) - 0.5 * np.log(2 * np.pi)
    return _block_terms(x, c, p) | {"loglik": c * density}


def _m_step(st, p, n, floor):
    with np.errstate(divide="ignore", invalid="ignore"):
        m1, m2 = st["s1"] / st["s0"], st["t1"] / st["t0"]
        sigma1 = np.sqrt(np.maximum(st["s2"] / st["s0"] - m1 * m1, 0.0))
        sigma2 = np.sqrt(np.maximum(st["t2"] / st["t0"] - m2 * m2, 0.0))
    return {"weight": st["s0"] / n, "mu1": p["mu1"] + m1, "sigma1": np.maximum(sigma1, floor),
            "mu2": p["mu2"] + m2, "sigma2": np.maximum(sigma2, floor)}


FIT_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("n1", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("mu1", T.DoubleType()),
    T.StructField("sigma1", T.DoubleType()),
    T.StructField("mu2", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
])


def gmm_one_step(df: DataFrame, value: str, w: float, mu1: float, sigma1: float,
                 mu2: float, sigma2: float) -> DataFrame:
    """One EM update from the given parameters over the finite values of ``value``.

    Returns one row: n, n1, weight, mu1, sigma1, mu2, sigma2 (components in
    the order given, no floor).
    """
    x = F.col(value)
    sample = df.where(is_finite(x))
    g = responsibility(x, w, mu1, sigma1, mu2, sigma2)
    h = F.lit(1.0) - g
    d1 = x - F.lit(float(mu1))
    d2 = x - F.lit(float(mu2))
    agg = sample.agg(F.count(F.lit(1)).alias("n"), F.sum(g).alias("s0"), F.sum(g * d1).alias("s1"),
                     F.sum(g * d1 * d1).alias("s2"), F.sum(h).alias("t0"), F.sum(h * d2).alias("t1"),
                     F.sum(h * d2 * d2).alias("t2"))
    m1 = F.try_divide(F.col("s1"), F.col("s0"))
    m2 = F.try_divide(F.col("t1"), F.col("t0"))
    return agg.select(
        F.col("n"), F.col("s0").alias("n1"), F.try_divide(F.col("s0"), F.col("n")).alias("weight"),
        (F.lit(float(mu1)) + m1).alias("mu1"),
        F.sqrt(F.greatest(F.try_divide(F.col("s2"), F.col("s0")) - m1 * m1, F.lit(0.0))).alias("sigma1"),
        (F.lit(float(mu2)) + m2).alias("mu2"),
        F.sqrt(F.greatest(F.try_divide(F.col("t2"), F.col("t0")) - m2 * m2, F.lit(0.0))).alias("sigma2"))


def gmm_fit(df: DataFrame, value: str, by: Sequence[str] = (), tol: float | None = 1e-3,
            max_iter: int = 500, min_rows: int = 1, sigma_floor: float = 1e-6, init: DataFrame | None = None,
            block_values: int = BLOCK_VALUES, history: bool = False) -> DataFrame:
    """Fit a two-normal mixture to the finite values of ``value``, per group.

    Returns one row per group with ``by`` columns and n, n1, weight, mu1,
    sigma1, mu2, sigma2, iterations, converged. The component with the
    higher final mean is reported first; ``weight`` and ``n1`` belong to it.
    ``tol=None`` runs exactly ``max_iter`` steps. Groups with fewer than
    ``min_rows`` rows are left out; a group that degenerates (a component
    losing all weight) gets NULL parameters without stopping the others.

    ``init`` is a table of the group columns with weight, mu1, sigma1, mu2 and
    sigma2 to start from; groups without a full row take the default start.

    With ``history`` there are two more columns: loglik at the final
    parameters, and the parameters and log-likelihood after every step, with
    the components in the order of the start.
    """
    warm = init is not None
    schema = T.StructType([*FIT_SCHEMA.fields, T.StructField("loglik", T.DoubleType()), history_field(PARAMS)]) if history else FIT_SCHEMA

    def solve(moments, sums):
        n, mean, sd = moments["n"], moments["mean"], np.sqrt(moments["var"])
        cur = {"weight": np.full(len(n), 0.5), "mu1": mean.copy(), "sigma1": sd.copy(), "mu2": mean - 1.0, "sigma2": sd.copy()}
        if warm:
            given = np.all([np.isfinite(moments[f"start_{k}"]) for k in PARAMS], axis=0)
            cur = {k: np.where(given, moments[f"start_{k}"], v) for k, v in cur.items()}
        iters = np.zeros(len(n), dtype="int32")
        conv = np.zeros(len(n), dtype=bool)
        active = sd > 0
        bad = ~active
        steps: list[list[dict]] = [[] for _ in n]
        for _ in range(max_iter):
            idx = np.flatnonzero(active)
            if idx.size == 0:
                break
            p = {k: v[idx] for k, v in cur.items()}
            st = sums(idx, p)
            if history:
                record(steps, idx, iters[idx], {"loglik": st["loglik"]} | p)
            new = _m_step(st, p, n[idx], sigma_floor * sd[idx])
            change = sum(np.abs(new[k] - p[k]) for k in PARAMS[1:])
            for k in cur:
                cur[k][idx] = new[k]
            iters[idx] += 1
            finite = np.isfinite(change)
            done = finite & (change <= tol) if tol is not None else np.zeros(idx.size, dtype=bool)
            bad[idx[~finite]] = True
            conv[idx[done]] = True
            active[idx[done | ~finite]] = False
        swap = cur["mu2"] > cur["mu1"]
        weight = np.where(swap, 1.0 - cur["weight"], cur["weight"])
        table = pd.DataFrame({
            "n1": n * weight, "weight": weight,
            "mu1": np.where(swap, cur["mu2"], cur["mu1"]), "sigma1": np.where(swap, cur["sigma2"], cur["sigma1"]),
            "mu2": np.where(swap, cur["mu1"], cur["mu2"]), "sigma2": np.where(swap, cur["sigma1"], cur["sigma2"])})
        table.loc[bad] = np.nan
        table.insert(0, "n", n.astype("int64"))
        table = table.assign(iterations=iters, converged=conv)
        if not history:
            return table
        loglik, idx = np.full(len(n), np.nan), np.flatnonzero(~bad)
        if idx.size:
            p = {k: v[idx] for k, v in cur.items()}
            loglik[idx] = sums(idx, p)["loglik"]
            record(steps, idx, iters[idx], {"loglik": loglik[idx]} | p)
        return table.assign(loglik=loglik, history=steps)

    start = None if init is None else init.select(*by, *[F.col(k).cast("double").alias(f"start_{k}") for k in PARAMS])
    terms, block_terms = (_step_terms_with_loglik, _block_terms_with_loglik) if history else (_step_terms, _block_terms)
    return fit_by_group(df, value, by, solve, terms, block_terms, schema, min_rows, start, block_values)


def label_regimes(df: DataFrame, value: str, fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Probability of the higher-mean component for each row under its group's fit.

    ``fits`` is the output of :func:`gmm_fit` (higher-mean component first);
    rows of groups without a fit and rows with non-finite values drop out.
    """
    f = fits.where(F.col("mu1").isNotNull()).select(*by, "weight", "mu1", "sigma1", "mu2", "sigma2")
    x = F.col(value)
    joined = df.where(is_finite(x)).join(f, list(by), "inner")
    gamma = responsibility(x, F.col("weight"), F.col("mu1"), F.col("sigma1"), F.col("mu2"), F.col("sigma2"))
    return (joined.withColumn("gamma_high", gamma)
            .withColumn("regime", F.when(F.col("gamma_high") >= 0.5, F.lit("high")).otherwise(F.lit("low")))
            .drop("weight", "mu1", "sigma1", "mu2", "sigma2"))
