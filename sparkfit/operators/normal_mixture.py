"""Mixture of normals in several dimensions, with full covariances, by expectation-maximisation.

A step gives every point x its probability rₖ of each component k under the
current values. Then the component's weight is the mean of rₖ, its mean the
rₖ-weighted mean of the points, and its covariance the rₖ-weighted one around
the new mean. Sums are taken around the previous mean, so that the covariance
doesn't suffer cancellation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sparkfit.operators.blocks import TASK_NUMBERS, Blocks, Steps
from sparkfit.operators.linalg import stack

# Smallest eigenvalue of a component's correlation matrix; below it the covariance counts as singular.
SINGULAR = 1e-12


class Components(NamedTuple):
    """Weights (k), means (k × d) and covariances (k × d × d) of the components."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def sds(self) -> np.ndarray:
        return np.sqrt(np.diagonal(self.covariances, axis1=1, axis2=2))

    def usable(self) -> bool:
        """Whether every component has weight and a covariance that can be inverted."""
        if not all(np.all(np.isfinite(v)) for v in self) or np.any(self.weights <= 0):
            return False
        if np.any(np.diagonal(self.covariances, axis1=1, axis2=2) <= 0):
            return False
        sds = self.sds()
        return bool(np.linalg.eigvalsh(self.covariances / (sds[:, :, None] * sds[:, None, :])).min() > SINGULAR)


class MixtureFit(NamedTuple):
    """``components`` and ``loglik`` are None where a covariance became singular."""

    components: Components | None
    loglik: float | None
    n: int
    iterations: int
    converged: bool


def log_densities(x: np.ndarray, parts: Components) -> np.ndarray:
    """ln(weight · density) of every component (rows) at every point (columns)."""
    found = []
    for weight, mean, covariance in zip(*parts):
        root = np.linalg.cholesky(covariance)
        z = np.linalg.solve(root, (x - mean).T)
        norm = np.log(weight) - np.log(np.diag(root)).sum() - 0.5 * len(mean) * np.log(2 * np.pi)
        found.append(norm - 0.5 * (z * z).sum(axis=0))
    return np.array(found)


def probabilities(x: np.ndarray, parts: Components) -> tuple[np.ndarray, np.ndarray]:
    """Each component's probability at every point, and the points' log densities."""
    logs = log_densities(x, parts)
    top = logs.max(axis=0)
    shares = np.exp(logs - top)
    total = shares.sum(axis=0)
    return shares / total, top + np.log(total)


def _step_sums(x: np.ndarray, parts: Components) -> np.ndarray:
    """Count and log-likelihood, then per component the sums of r, r·δ and r·δδᵀ with δ = x − mean."""
    r, density = probabilities(x, parts)
    sums = [[len(x), density.sum()]]
    for share, mean in zip(r, parts.means):
        off = x - mean
        sums += [[share.sum()], share @ off, ((off * share[:, None]).T @ off).ravel()]
    return np.concatenate(sums)


def _steps(start: Components, tol: float, max_iter: int) -> Steps:
    k, d = start.means.shape
    parts = start
    for step in range(max_iter + 1):
        sums = yield parts
        n, loglik = int(sums[0]), float(sums[1])
        if step and (change <= tol or step == max_iter):
            return MixtureFit(parts, loglik, n, step, bool(change <= tol))
        own = sums[2:].reshape(k, 1 + d + d * d)
        with np.errstate(divide="ignore", invalid="ignore"):
            shift = own[:, 1:1 + d] / own[:, :1]
            spread = own[:, 1 + d:].reshape(k, d, d) / own[:, :1, None] - shift[:, :, None] * shift[:, None, :]
        new = Components(own[:, 0] / n, parts.means + shift, spread)
        if not new.usable():
            return MixtureFit(None, None, n, step + 1, False)
        change = np.abs(shift).sum() + np.abs(new.sds() - parts.sds()).sum()
        parts = new


def fit_mixture(df: DataFrame, vector: str, start: Components, tol: float = 1e-3, max_iter: int = 500,
                task_numbers: int = TASK_NUMBERS) -> MixtureFit:
    """Fit the mixture to the vectors of ``vector``, which all have the length of the start means and finite values.

    Stops after the first step in which the absolute changes of all means and
    standard deviations add up to at most ``tol``, or after ``max_iter`` steps.
    """
    with Blocks(df.select(vector), lambda pdf: stack(pdf[vector])) as blocks:
        found = blocks.fit(lambda: _steps(start, tol, max_iter), _step_sums, task_numbers)
    return found or MixtureFit(None, None, 0, 0, False)


def component_probabilities(df: DataFrame, vector: str, parts: Components, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns of every row with ``p1``, ``p2``…, its probability of each component."""
    names = [f"p{i + 1}" for i in range(len(parts.weights))]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(name, T.DoubleType()) for name in names])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                shares, _ = probabilities(stack(pdf[vector]), parts)
                yield pd.concat([pdf[list(keep)], pd.DataFrame(shares.T, columns=names, index=pdf.index)], axis=1)

    return df.select(*keep, vector).mapInPandas(score, schema)
