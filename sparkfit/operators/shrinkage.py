"""A Beta prior for the pass rates of many units, learnt from all of them.

The log-likelihood of Beta(a, b) given s passes in n trials per unit,
Σ ln B(a+s, b+n−s) − ln B(a, b), splits into sums over s, over n−s and over n
alone. So Spark counts how often each of these numbers occurs, and every step
of the search works on the distinct numbers. All trials together bound how many
there are: T trials allow at most √(2T) different values of each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.functions.special import digamma, lgamma

# Terms of ln Γ(a+k) − ln Γ(a) that are added one by one; the difference of two
# large log-gammas would lose the digits that tell near-equal priors apart.
HEAD = 128

GRID = 49


class Tally:
    """Distinct whole numbers with how often each occurs."""

    def __init__(self, numbers: np.ndarray, counts: np.ndarray):
        self.numbers = np.asarray(numbers, float)
        self.counts = np.asarray(counts, float)
        large = self.numbers > HEAD
        self.large, self.large_counts = self.numbers[large], self.counts[large]
        # How many numbers are above 0, 1, … HEAD − 1: the weight of each single term.
        at = np.bincount(np.minimum(self.numbers, HEAD).astype(int), self.counts, HEAD + 1)
        self.above = at[::-1].cumsum()[::-1][1:]

    def height(self, a: float) -> float:
        """Σ count · (ln Γ(a+number) − ln Γ(a))."""
        return float(self.above @ np.log(a + np.arange(HEAD)) + self.large_counts @ (lgamma(a + self.large) - lgamma(a + HEAD)))

    def slope(self, a: float) -> float:
        """The derivative of :meth:`height` in a."""
        return float(self.above @ (1.0 / (a + np.arange(HEAD))) + self.large_counts @ (digamma(a + self.large) - digamma(a + HEAD)))


def tallies(units: DataFrame, n: str, s: str) -> tuple[Tally, Tally, Tally]:
    """How often each number of passes, of failures and of trials occurs."""
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), c.cast("long").alias("number"))
                                for kind, c in enumerate([F.col(s), F.col(n) - F.col(s), F.col(n)])]))
    found = units.select(kinds.alias("e")).groupBy("e.kind", "e.number").count().toPandas()
    return tuple(Tally(own["number"], own["count"]) for own in (found[found["kind"] == kind] for kind in range(3)))


def _bisect(slope, low: float, high: float, steps: int = 55) -> float:
    """Where the decreasing ``slope`` crosses zero, or the end towards which it points."""
    for _ in range(steps):
        middle = 0.5 * (low + high)
        if middle in (low, high):
            break
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return 0.5 * (low + high)


def fit_beta_prior(units: DataFrame, n: str, s: str, smallest: float = 0.01, largest: float = 1e4) -> tuple[float, float] | None:
    """The a and b of greatest marginal likelihood with ``smallest`` ≤ a+b ≤ ``largest``.

    ``units`` has one row per unit. Of equal maxima the largest a+b counts.
    None where all trials have the same result, or there are none: no
    prior is best then.
    """
    passes, failures, trials = tallies(units, n, s)
    if not passes.counts @ passes.numbers or not failures.counts @ failures.numbers:
        return None

    def best_mean(size: float) -> float:
        """The prior mean of greatest likelihood for a given a+b; the likelihood is concave in it."""
        return _bisect(lambda m: passes.slope(size * m) - failures.slope(size * (1 - m)), 0.0, 1.0)

    def profile(log_size: float) -> tuple[float, float]:
        """Greatest likelihood for a given ln(a+b), and its slope."""
        size = np.exp(log_size)
        m = best_mean(size)
        a, b = size * m, size * (1 - m)
        slope = m * passes.slope(a) + (1 - m) * failures.slope(b) - trials.slope(size)
        return passes.height(a) + failures.height(b) - trials.height(size), slope

    grid = np.linspace(np.log(smallest), np.log(largest), GRID)
    heights, slopes = np.array([profile(g) for g in grid]).T
    # A maximum lies at an end or where the slope turns from up to down.
    peaks = [_bisect(lambda g: profile(g)[1], grid[i], grid[i + 1])
             for i in np.flatnonzero((slopes[:-1] > 0) & (slopes[1:] <= 0))]
    options = [(grid[0], heights[0]), (grid[-1], heights[-1])] + [(g, profile(g)[0]) for g in peaks]
    top = max(height for _, height in options)
    log_size = max(g for g, height in options if height >= top - 1e-12 * abs(top))
    size = float(np.clip(np.exp(log_size), smallest, largest))
    m = best_mean(size)
    return size * m, size * (1 - m)
