"""Clusters of points: mixtures of normals, in one task and spread over many, and nearest centres."""

import numpy as np
import pytest
from sparkfit.operators.normal_mixture import Components, fit_mixture


def plain_fit(x, start, tol):
    w, means, covs = (v.copy() for v in start)
    for step in range(1, 501):
        dens = np.array([wk * np.exp(-0.5 * np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m)) / np.sqrt(np.linalg.det(2 * np.pi * c))
                         for wk, m, c in zip(w, means, covs)])
        r = dens / dens.sum(axis=0)
        new = np.array([np.average(x, axis=0, weights=k) for k in r])
        new_covs = np.array([np.cov(x.T, aweights=k, ddof=0) for k in r])
        sds, old = (np.sqrt(np.diagonal(c, axis1=1, axis2=2)) for c in (new_covs, covs))
        change = np.abs(new - means).sum() + np.abs(sds - old).sum()
        w, means, covs = r.mean(axis=1), new, new_covs
        if change <= tol:
            break
    return w, means, covs, step


@pytest.mark.parametrize("task_numbers", [10**6, 0])
def test_mixture_equals_a_plain_fit(spark, task_numbers):
    rng = np.random.default_rng(4)
    x = np.r_[rng.multivariate_normal([0, 0], [[2, 1.5], [1.5, 2]], 300), rng.multivariate_normal([1, 3], [[1, -0.5], [-0.5, 1]], 200)]
    start = Components(np.full(2, 0.5), np.array([[0.0, -1.0], [0.0, 4.0]]), np.array([np.eye(2)] * 2))
    fit = fit_mixture(spark.createDataFrame([(p.tolist(),) for p in x], "v array<double>").repartition(3), "v", start, 0.01, task_numbers=task_numbers)
    w, means, covs, steps = plain_fit(x, start, 0.01)
    assert fit.converged and fit.iterations == steps and fit.n == 500
    for got, want in zip(fit.components, (w, means, covs)):
        assert np.allclose(got, want, atol=1e-8)
