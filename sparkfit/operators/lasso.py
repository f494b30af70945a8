"""Least squares with an absolute penalty, which sets the coefficients of needless terms to zero.

The fit needs only the covariances of terms and response, so one pass over the
rows serves all penalties. Coordinates are then improved in turn until the gap to
the dual problem bounds the distance to the minimum.
"""

from __future__ import annotations

import numpy as np


class Moments:
    """Counts, means and covariances of terms and response from their sums of products.

    ``sums`` is the matrix ZᵀZ of rows z = (1, terms…, response).
    """

    def __init__(self, sums: np.ndarray):
        self.n = int(round(sums[0, 0]))
        self.sums = sums
        mean = sums[0] / sums[0, 0]
        self.mean, self.response = mean[1:-1], mean[-1]
        self.covariance = sums[1:, 1:] / sums[0, 0] - np.outer(mean[1:], mean[1:])

    def squared_error(self, coefficients: np.ndarray) -> float:
        """Mean squared error of a model (intercept, terms…) over these rows."""
        off = np.append(coefficients, -1.0)
        return float(max(off @ self.sums @ off, 0.0) / self.n)


def fit(moments: Moments, reg: float, start: np.ndarray | None = None, gap: float = 1e-9, max_rounds: int = 100_000) -> np.ndarray:
    """Intercept and coefficients that minimise half the mean squared error plus reg · Σ sd · |coefficient|.

    Terms that never vary get 0. The result lies at most ``gap`` above the
    minimum, relative to it. ``start`` is an earlier model to begin from.
    """
    c = moments.covariance
    variance = np.diag(c)[:-1]
    # Rounding leaves a constant term a variance of about 1e-16 times its square.
    varies = variance > 1e-12 * moments.mean ** 2
    sd = np.sqrt(np.where(varies, variance, 1.0))
    inner = np.where(varies[:, None] & varies, c[:-1, :-1] / np.outer(sd, sd), 0.0)
    target, spread = np.where(varies, c[:-1, -1] / sd, 0.0), c[-1, -1]
    b = np.zeros(len(sd)) if start is None else np.where(varies, start[1:] * sd, 0.0)
    left = target - inner @ b
    for round_ in range(max_rounds):
        # Every tenth round looks at all terms, the others at those in use.
        for j in np.flatnonzero(varies if round_ % 10 == 0 else b != 0):
            pull = left[j] + b[j]
            new = np.sign(pull) * max(abs(pull) - reg, 0.0)
            if new != b[j]:
                left -= inner[:, j] * (new - b[j])
                b[j] = new
        if round_ % 10 == 0:
            left = target - inner @ b
            error = spread - 2 * b @ target + b @ inner @ b
            height = 0.5 * error + reg * np.abs(b).sum()
            shrink = min(1.0, reg / max(np.abs(left).max(), 1e-300))
            if height - (shrink * (spread - b @ target) - 0.5 * shrink ** 2 * error) <= gap * height + 1e-300:
                break
    coefficients = b / sd
    return np.concatenate([[moments.response - coefficients @ moments.mean], coefficients])
