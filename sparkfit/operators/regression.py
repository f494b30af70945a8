"""Linear and logistic regression on labelled rows ``(label, features)``.

- Least squares and ridge solve the normal equations from one pass of
  sufficient statistics (the Gram matrix of [1, x, y]) per group.
- Gradient descent for squared loss also needs only that Gram matrix, so
  every step runs on the driver after one Spark pass.
- Logistic regression packs the rows into matrices once. A Newton step sums the
  gradient Σ(y−p)x and Hessian Σp(1−p)xxᵀ over them, a gradient step the
  gradient and the loss; mini-batches are chosen by a keyed uniform per row
  and step.

Features arrive as ``array<double>`` of fixed length k; rows are assumed
validated (see :mod:`sparkfit.operators.prepare`).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.keyed_random import counter_uniform
from sparkfit.operators.blocks import Blocks, Steps
from sparkfit.operators.linalg import full_rank, gram_rows, stack, sum_vectors, triu_size, unpack_sym


def design(pdf: pd.DataFrame, features: str, intercept: bool) -> np.ndarray:
    x = stack(pdf[features])
    if intercept:
        x = np.hstack([np.ones((len(pdf), 1)), x])
    return x


class Gram:
    """Sufficient statistics of one group: n, XᵀX, Xᵀy, yᵀy."""

    def __init__(self, vec: np.ndarray, p: int):
        m = unpack_sym(vec, p + 1)
        self.xtx = m[:p, :p]
        self.xty = m[:p, p]
        self.yty = m[p, p]
        self.n = int(round(m[0, 0])) if vec.size else 0


def gram_by(df: DataFrame, label: str, features: str, k: int, by: Sequence[str] = (),
            intercept: bool = True, count_col: bool = True) -> dict:
    """Gram matrix of [1, x, y] (or [x, y]) per group, one Spark pass.

    With ``intercept=False`` an extra leading column of ones is still
    accumulated (for the row count) and stripped afterwards.
    """
    p = k + 1

    def rows(pdf):
        x = design(pdf, features, True)
        y = pdf[label].to_numpy(float)[:, None]
        return gram_rows(np.hstack([x, y]))

    vecs = sum_vectors(df, by, rows, triu_size(p + 1))
    out = {}
    for key, vec in vecs.items():
        g = Gram(vec, p)
        if not intercept:
            full = unpack_sym(vec, p + 1)
            g.xtx = full[1:p, 1:p]
            g.xty = full[1:p, p]
        out[key] = g
    return out


def solve_ols(g: Gram, min_rows: int | None = None, reg: float = 0.0, penalize_first: bool = False):
    """Coefficients minimising (1/2n)‖y − Xβ‖² + (reg/2)‖β₁..‖²; None when singular."""
    p = g.xtx.shape[0]
    if g.n == 0 or (min_rows is not None and g.n < min_rows):
        return None
    a = g.xtx / g.n
    if reg:
        d = np.ones(p)
        if not penalize_first:
            d[0] = 0.0
        a = a + reg * np.diag(d)
    if not full_rank(a):
        return None
    return np.linalg.solve(a, g.xty / g.n)


def rss(g: Gram, beta: np.ndarray) -> float:
    return float(g.yty - 2.0 * beta @ g.xty + beta @ g.xtx @ beta)


def linear_gd_from_gram(g: Gram, step: float = 1.0, reg: float = 0.0, max_iter: int = 100,
                        stop_early: bool = False):
    """Gradient descent for squared loss with an unpenalised intercept.

    Step t uses η = step/√t: r = Xβ − y, β ← β − η(mean(r·x) + reg·β₁..).
    The mean gradient is (XᵀXβ − Xᵀy)/n, so no pass over the rows is needed.
    """
    p = g.xtx.shape[0]
    beta = np.zeros(p)
    pen = np.ones(p)
    pen[0] = 0.0
    history = []
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, max_iter + 1):
            eta = step / np.sqrt(t)
            grad = (g.xtx @ beta - g.xty) / g.n + reg * pen * beta
            new = beta - eta * grad
            history.append((t, new.copy()))
            if stop_early and np.linalg.norm(new - beta) < 1e-3 * max(np.linalg.norm(new), 1.0):
                beta = new
                break
            beta = new
    return beta, history


def linear_scores(df: DataFrame, features: str, beta: np.ndarray, intercept: bool = True) -> Column:
    """b₀ + x·b as a built-in expression over the feature array."""
    b = [float(v) for v in beta]
    total = F.lit(b[0]) if intercept else F.lit(0.0)
    coefs = b[1:] if intercept else b
    f = F.col(features)
    for i, c in enumerate(coefs):
        total = total + f.getItem(i) * F.lit(c)
    return total


def _sigmoid(z):
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


def _logistic_matrix(label: str, features: str, intercept: bool):
    """Packs rows as their design row followed by the label."""
    return lambda pdf: np.column_stack([design(pdf, features, intercept), pdf[label].to_numpy(float)])


def _logistic_sums(m: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Rows, summed log loss, Σ(y−p)x and Σp(1−p)xxᵀ at ``beta``."""
    x, y = m[:, :-1], m[:, -1]
    eta = x @ beta
    p = _sigmoid(eta)
    w = p * (1.0 - p)
    return np.concatenate([[len(m), (np.logaddexp(0.0, eta) - y * eta).sum()], (y - p) @ x, ((x * w[:, None]).T @ x).ravel()])


def _newton_steps(p: int, tol: float, max_iter: int) -> Steps:
    """Newton steps from 0 until one is at most ``tol`` long."""
    beta, history, inverse, norm = np.zeros(p), [], None, np.inf
    for it in range(1, max_iter + 1):
        sums = yield beta
        n, hessian = int(round(sums[0])), sums[2 + p:].reshape(p, p)
        norm = np.inf
        if not full_rank(hessian, 1e-12):
            break
        step = np.linalg.solve(hessian, sums[2:2 + p])
        beta, inverse = beta + step, np.linalg.inv(hessian)
        norm = float(np.linalg.norm(step))
        history.append((it, beta, norm))
        if norm <= tol or not np.all(np.isfinite(beta)):
            break
    converged = norm <= tol and bool(np.all(np.isfinite(beta)))
    return {"beta": beta if converged else None, "n": n, "converged": converged,
            "inv": inverse if converged else None, "history": history}


def newton_logistic(df: DataFrame, label: str, features: str, k: int, intercept: bool = True, tol: float = 1e-8,
                    max_iter: int = 25) -> dict:
    """Maximum-likelihood logistic regression by Newton steps from 0.

    Returns ``{(): result}``, or nothing without rows: coefficients (None when
    the Hessian is singular or the labels are separable), n, converged, the
    inverse Hessian at the last step and the history of (iteration, beta,
    step_norm).
    """
    with Blocks(df.select(label, features), _logistic_matrix(label, features, intercept)) as blocks:
        found = blocks.fit(lambda: _newton_steps(k + int(intercept), tol, max_iter), _logistic_sums)
    return {} if found is None else {(): found}


def newton_logistic_by(df: DataFrame, label: str, features: str, k: int, by: Sequence[str], tol: float = 1e-8,
                       max_iter: int = 25, min_rows: int = 1) -> DataFrame:
    """:func:`newton_logistic` with an intercept for every group of at least ``min_rows`` rows.

    Returns one row per group and index of a coefficient: ``by``, index,
    coefficient, n, converged. Groups don't affect each other.
    """
    schema = T.StructType([T.StructField("index", T.IntegerType()), T.StructField("coefficient", T.DoubleType()),
                           T.StructField("n", T.LongType()), T.StructField("converged", T.BooleanType())])

    def steps() -> Steps:
        fit = yield from _newton_steps(k + 1, tol, max_iter)
        if fit["n"] < min_rows:
            return []
        return [(i, None if fit["beta"] is None else float(fit["beta"][i]), fit["n"], fit["converged"]) for i in range(k + 1)]

    with Blocks(df.select(*by, label, features), _logistic_matrix(label, features, True), by) as blocks:
        return blocks.fit_groups(steps, _logistic_sums, schema)


def _penalised_steps(p: int, reg: float, tol: float, max_iter: int) -> Steps:
    """Newton steps on mean log loss + ½·reg·‖w‖², halved where one would raise it; the first coefficient is free."""
    penalty = np.full(p, float(reg))
    penalty[0] = 0.0
    beta, last, step = np.zeros(p), np.inf, np.zeros(p)
    for _ in range(max_iter):
        sums = yield beta + step
        n, ahead = sums[0], beta + step
        loss = sums[1] / n + 0.5 * penalty @ ahead ** 2
        if not loss <= last + 1e-12 * abs(last):
            step = 0.5 * step
            continue
        beta, last = ahead, loss
        slope = sums[2:2 + p] / n - penalty * beta
        step = np.linalg.lstsq(sums[2 + p:].reshape(p, p) / n + np.diag(penalty), slope, rcond=None)[0]
        if np.linalg.norm(step) <= tol * (1.0 + np.linalg.norm(beta)):
            break
    return beta + step


def penalised_logistic(df: DataFrame, label: str, features: str, k: int, penalties: Sequence[float], tol: float = 1e-10,
                       max_iter: int = 200) -> dict[float, np.ndarray]:
    """Intercept and weights that minimise mean log loss + ½·penalty·‖weights‖², for each penalty.

    The rows must hold both labels; otherwise no intercept is best.
    """
    with Blocks(df.select(label, features), _logistic_matrix(label, features, True)) as blocks:
        return {reg: blocks.fit(lambda reg=reg: _penalised_steps(k + 1, reg, tol, max_iter), _logistic_sums) for reg in penalties}


def logistic_losses(df: DataFrame, label: str, features: str, models: dict[float, np.ndarray]) -> DataFrame:
    """Every row's probability and log loss under each model: reg, label, p, loss."""
    def score(batches):
        for pdf in batches:
            if len(pdf):
                x, y = design(pdf, features, True), pdf[label].to_numpy(float)
                for reg, beta in models.items():
                    eta = x @ beta
                    yield pd.DataFrame({"reg": reg, "label": y.astype("int32"), "p": _sigmoid(eta), "loss": np.logaddexp(0.0, eta) - y * eta})

    return df.select(label, features).mapInPandas(score, "reg double, label int, p double, loss double")


def _descent_sums(m: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Rows, summed log loss and Σ(p−y)x at ``w``."""
    x, y = m[:, :-1], m[:, -1]
    eta = x @ w
    return np.concatenate([[len(m), (np.logaddexp(0.0, eta) - y * eta).sum()], (_sigmoid(eta) - y) @ x])


def logistic_gd(df: DataFrame, label: str, features: str, k: int, step: float = 0.1, reg: float = 1.0,
                max_iter: int = 10, fraction: float = 1.0, seed: int = 0, id_col: str | None = None):
    """L2-penalised logistic regression (no intercept) by (mini-)batch gradient steps.

    Step t: η = step/√t, g = batch mean of (p−y)x, w′ = (1−η·reg)w − ηg.
    The loss recorded for step t is the batch's mean log loss plus
    ½·reg·‖w‖², at the weights before the step. Stops early when
    ‖w′−w‖ < 0.001·max(‖w′‖, 1). With ``fraction`` < 1 each step uses the
    rows whose keyed uniform (seed, step, id) is below ``fraction``.
    """
    def descend() -> Steps:
        w, history = np.zeros(k), []
        for t in range(1, max_iter + 1):
            sums = yield t, w
            if not sums[0]:
                break
            loss = sums[1] / sums[0] + 0.5 * reg * float(w @ w)
            eta = step / np.sqrt(t)
            new = (1.0 - eta * reg) * w - eta * sums[2:] / sums[0]
            history.append((t, float(loss), new))
            short = np.linalg.norm(new - w) < 1e-3 * max(np.linalg.norm(new), 1.0)
            w = new
            if short:
                break
        return w, history

    def sums(m: np.ndarray, at: tuple[int, np.ndarray]) -> np.ndarray:
        t, w = at
        if fraction < 1.0:
            ids = np.ascontiguousarray(m[:, -1]).view(np.int64)
            m = m[counter_uniform(seed, ids, np.zeros(1, np.int64), t, 0) < fraction, :-1]
        return _descent_sums(m, w)

    def matrix(pdf: pd.DataFrame) -> np.ndarray:
        rows = np.column_stack([stack(pdf[features]), pdf[label].to_numpy(float)])
        # Ids keep their 64 bits: they are stored as they are, not converted.
        return rows if fraction >= 1.0 else np.column_stack([rows, pdf[id_col].to_numpy(np.int64).view(float)])

    with Blocks(df.select(*([id_col] if fraction < 1.0 else []), label, features), matrix) as blocks:
        return blocks.fit(descend, sums) or (np.zeros(k), [])
