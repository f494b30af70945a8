"""Beta priors learnt from many units, exact tail probabilities and false discovery rates."""

import math

import numpy as np
import pytest

from sparkfit.functions.special import hypergeometric_cdf
from sparkfit.operators.shrinkage import fit_beta_prior


def loglik(units, a, b):
    def log_beta(p, q):
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)
    return sum(log_beta(a + s, b + n - s) - log_beta(a, b) for n, s in units)


def frame(spark, units):
    return spark.createDataFrame([(i, *unit) for i, unit in enumerate(units)], "unit_id long, n long, s long")


def test_no_prior_on_a_grid_is_better(spark):
    rng = np.random.default_rng(3)
    trials = np.r_[rng.integers(1, 9, 150), 40, 3000]
    units = [(int(n), int(rng.binomial(n, rng.beta(2, 5)))) for n in trials]
    a, b = fit_beta_prior(frame(spark, units), "n", "s")
    best = loglik(units, a, b)
    assert best >= max(loglik(units, size * m, size * (1 - m)) for size in np.geomspace(0.01, 1e4, 40) for m in np.linspace(0.02, 0.98, 40))
    assert best >= max(loglik(units, a * f, b * g) for f in (0.999, 1, 1.001) for g in (0.999, 1, 1.001)) - 1e-9


def test_prior_without_information_and_without_optimum(spark):
    # One trial each says nothing about the spread: the largest a+b counts.
    a, b = fit_beta_prior(frame(spark, [(1, 1)] * 30 + [(1, 0)] * 10), "n", "s")
    assert a + b == pytest.approx(1e4) and a / (a + b) == pytest.approx(0.75)
    assert fit_beta_prior(frame(spark, [(3, 3), (1, 1)]), "n", "s") is None
    assert fit_beta_prior(frame(spark, []), "n", "s") is None


def test_hypergeometric_probabilities():
    for total, marked, drawn in ((10, 4, 5), (30, 29, 12), (9, 0, 4), (200, 90, 120)):
        ways = [math.comb(marked, i) * math.comb(total - marked, drawn - i) if 0 <= drawn - i <= total - marked else 0 for i in range(marked + 1)]
        for x in range(max(0, drawn + marked - total), min(marked, drawn) + 1):
            assert hypergeometric_cdf(x, total, marked, drawn) == pytest.approx(sum(ways[:x + 1]) / sum(ways), rel=1e-12)
