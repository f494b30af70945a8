"""Drifts of series: a fit ends where plain updates come to rest, and the drift is taken out of the readings."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from sparkfit.functions.special import digamma
from sparkfit.operators import trend
from sparkfit.sources.tables import READINGS

START = datetime(2026, 1, 5)


def at_rest(t, x):
    """Level, slope, sigma, nu and log-likelihood after so many plain updates that nothing moves any more."""
    level, slope, sigma, nu = x.mean(), 0.0, 1.0, 2 + 2 / (x.var() - 1) if x.var() > 1 else 4.0
    design = np.stack([np.ones_like(t), t], axis=1)
    for _ in range(1200):
        r = x - level - slope * t
        d = (r / sigma) ** 2
        u = (nu + 1) / (nu + d)
        c = np.mean(u + np.log((nu + d) / 2)) - float(digamma((nu + 1) / 2))
        level, slope = np.linalg.solve(design.T * u @ design, design.T @ (u * x))
        sigma = math.sqrt((u * r * r).mean())
        low, high = 1e-3, nu + 1
        for _ in range(45):
            middle = (low + high) / 2
            low, high = (middle, high) if float(digamma(middle / 2)) - math.log(middle / 2) - 1 + c < 0 else (low, middle)
        nu = min(high, 200.0)
    d = ((x - level - slope * t) / sigma) ** 2
    constant = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(nu * math.pi) - math.log(sigma)
    return level, slope, sigma, nu, float((constant - (nu + 1) / 2 * np.log1p(d / nu)).sum())


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    """Made-up series that drift: heavy tails, normal noise, glitches, an exact line, equal times and too few readings."""
    rng = np.random.default_rng(5)
    days = {k: np.sort(rng.uniform(0, 180, n)).round(6) for k, n in {1: 500, 2: 300, 3: 400, 4: 20, 6: 9}.items()} | {5: np.full(30, 7.0)}
    noise = {1: rng.standard_t(2.5, 500) * 2, 2: rng.normal(0, 3, 300), 3: rng.normal(0, 0.5, 400), 4: 0, 5: rng.normal(0, 1, 30), 6: rng.normal(0, 1, 9)}
    values = {k: 50 + 0.03 * k * t + noise[k] for k, t in days.items()}
    values[3][::100] *= 1000
    rows = [(1000 * k + i, k, START + timedelta(days=float(t)), None, float(v), None) for k in days for i, (t, v) in enumerate(zip(days[k], values[k]))]
    rows += rows[:40] + [(9001, 1, START, None, math.nan, None), (9002, 1, START, None, None, None)]
    path = tmp_path_factory.mktemp("drift")
    spark.createDataFrame(rows, READINGS).write.parquet(str(path / "readings.parquet"))
    return str(path), days, values


def test_large_series_stay_spread(spark, readings):
    df = spark.read.parquet(f"{readings[0]}/readings.parquet").where("series_id in (2, 4)").dropDuplicates(["reading_id"])
    here, spread = (trend.fit_trends(df, "value", "taken_at", ["series_id"], task_numbers=n).orderBy("series_id").collect() for n in (10**6, 100))
    assert here[1].slope is None and spread[1].slope is None
    assert list(here[0][1:]) == pytest.approx(list(spread[0][1:]), rel=1e-6)
    assert trend.fit_trends(df.limit(0), "value", "taken_at", ["series_id"]).count() == 0
