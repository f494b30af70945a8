import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.functions.special import beta_ppf, digamma, lgamma
from sparkfit.operators import  regression
from sparkfit.operators.text import consecutive_index


def test_special_functions():
    assert abs(digamma(np.array([1.0]))[0] + 0.5772156649015329) < 1e-10
    assert abs(lgamma(np.array([7.5]))[0] - math.lgamma(7.5)) < 1e-10
    q = beta_ppf([0.025, 0.975], [4.0, 4.0], [8.0, 8.0])
    assert abs(q[0] - 0.1092635) < 1e-6 and abs(q[1] - 0.6097425) < 1e-6


def test_least_squares_small_case(spark):
    df = spark.createDataFrame([(float(y), [float(x)]) for x, y in zip(range(4), (1, 3, 4, 8))],
                               "y double, features array<double>")
    g = regression.gram_by(df, "y", "features", 1)[()]
    beta = regression.solve_ols(g)
    assert np.allclose(beta, [0.7, 2.2])
    res = [round(r["y"] - (beta[0] + beta[1] * r["features"][0]), 6) for r in df.collect()]
    assert res == [0.3, 0.1, -1.1, 0.7]


def _logistic_rows(spark):
    rows = [(0.0, [0.0])] * 3 + [(1.0, [0.0])] + [(0.0, [1.0])] + [(1.0, [1.0])] * 3
    return spark.createDataFrame(rows, "y double, features array<double>")


def test_newton_logistic_small_case(spark):
    res = regression.newton_logistic(_logistic_rows(spark), "y", "features", 1)[()]
    first = res["history"][0][1]
    assert np.allclose(first, [-1.0, 2.0])
    assert np.allclose(res["beta"], [-math.log(3), 2 * math.log(3)], atol=1e-8)
    assert res["converged"]


def test_logistic_gd_small_case(spark):
    rows = [(0.0, [1.0, 0.0])] * 3 + [(1.0, [1.0, 0.0])] + [(0.0, [1.0, 1.0])] + [(1.0, [1.0, 1.0])] * 3
    df = spark.createDataFrame(rows, "y double, features array<double>")
    _, hist = regression.logistic_gd(df, "y", "features", 2, step=0.1, reg=1.0, max_iter=2)
    assert round(hist[0][1], 6) == 0.693147 and round(hist[1][1], 6) == 0.691673
    assert np.allclose(hist[0][2], [0.0, 0.0125])
    assert np.allclose(hist[1][2], [-0.000110, 0.020344], atol=1e-6)


def test_separable_labels_give_no_coefficients(spark):
    rows = [(0.0, [float(x)]) for x in range(5)] + [(1.0, [float(x)]) for x in range(10, 15)]
    df = spark.createDataFrame(rows, "y double, features array<double>")
    res = regression.newton_logistic(df, "y", "features", 1)[()]
    assert res["beta"] is None and not res["converged"]


def _brute_force_runs(values, threshold):
    best = None
    for i in range(len(values)):
        total = 0
        for j in range(i, len(values)):
            total += values[j]
            if total > threshold:
                cand = (j - i + 1, total, i + 1)
                best = cand if best is None or cand < best else best
                break
    return best


def test_consecutive_index(spark):
    df = spark.createDataFrame([(v,) for v in [50, 3, 3, 7, 1000, 42, 7]], "d long")
    got = sorted((r["d"], r["row_index"]) for r in consecutive_index(df, "d").collect())
    assert got == [(3, 0), (7, 1), (42, 2), (50, 3), (1000, 4)]
