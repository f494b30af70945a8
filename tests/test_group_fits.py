"""Grouped fits: both ways of computing them against a plain NumPy fit."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sparkfit.operators import mixture


def sample(spark):
    rng = np.random.default_rng(5)
    groups = {"a": np.r_[rng.normal(0, 1, 400), rng.normal(6, 2, 300)].round(2),
              None: np.r_[rng.normal(10, 1, 80), rng.normal(3, 2, 60)].round(1),
              "heavy": rng.standard_t(3, 500).round(2) * 2 + 1, "same": np.full(20, 4.0), "few": np.array([1.0, 2.0])}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    rows += [("a", None), ("a", math.nan), ("a", math.inf)]
    return groups, spark.createDataFrame(rows, "g string, x double").repartition(3)


def plain_mixture(x, tol=0.1):
    w, m1, s1, m2, s2 = 0.5, x.mean(), x.std(), x.mean() - 1, x.std()
    for step in range(1, 501):
        p1 = w / s1 * np.exp(-0.5 * ((x - m1) / s1) ** 2)
        p2 = (1 - w) / s2 * np.exp(-0.5 * ((x - m2) / s2) ** 2)
        g = p1 / (p1 + p2)
        new = (np.average(x, weights=g), np.average(x, weights=1 - g))
        sds = (np.average((x - new[0]) ** 2, weights=g) ** 0.5, np.average((x - new[1]) ** 2, weights=1 - g) ** 0.5)
        change = abs(new[0] - m1) + abs(new[1] - m2) + abs(sds[0] - s1) + abs(sds[1] - s2)
        w, (m1, m2), (s1, s2) = g.mean(), new, sds
        if change <= tol:
            break
    return (w, m1, s1, m2, s2, step) if m1 >= m2 else (1 - w, m2, s2, m1, s1, step)


@pytest.mark.parametrize("block_values", [10**6, 100])
def test_mixture_by_group(spark, block_values):
    groups, df = sample(spark)
    fits = {r["g"]: r for r in mixture.gmm_fit(df, "x", by=["g"], tol=0.1, min_rows=10, block_values=block_values).collect()}
    assert set(fits) == {"a", None, "heavy", "same"}
    assert fits["same"]["mu1"] is None and fits["same"]["n"] == 20 and not fits["same"]["converged"]
    for g in ("a", None, "heavy"):
        got = [fits[g][c] for c in ("weight", "mu1", "sigma1", "mu2", "sigma2", "iterations")]
        assert got == pytest.approx(plain_mixture(groups[g]), abs=1e-7)
        assert fits[g]["n"] == len(groups[g])


def test_mixture_start_values(spark):
    _, df = sample(spark)
    start = spark.createDataFrame([("a", 0.4, 6.0, 2.0, 0.0, 1.0)], "g string, " + ", ".join(f"{c} double" for c in mixture.PARAMS))
    usual = mixture.gmm_fit(df, "x", by=["g"]).where("g = 'a'").first()
    near = mixture.gmm_fit(df, "x", by=["g"], init=start).where("g = 'a'").first()
    one = mixture.gmm_fit(df.where("g = 'a'"), "x", init=start.drop("g")).first()
    assert near["iterations"] < usual["iterations"] and near["iterations"] == one["iterations"]
    assert near["mu1"] == pytest.approx(usual["mu1"], abs=0.05)


def many_series(spark):
    rng = np.random.default_rng(8)
    return spark.createDataFrame([(g, float(x)) for g in range(40) for x in (rng.standard_t(3, 30) * (1 + g % 3) + g).round(2)], "g int, x double")
