"""Straight lines with Student-t noise, fitted by group.

Values follow level + slope·t + noise, with t in days from the group's mean time.
The fit is the one of :mod:`sparkfit.operators.student_t` with the line in place
of the centre: an update gives every row its weight u, fits the line by
u-weighted least squares, and takes new scale and degrees of freedom from the
old residuals. These updates creep near the end, so after the first ones two
are extrapolated at a time (Varadhan and Roland, 2008), unless that would lower
the likelihood. A fit ends where the updates have come to rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import lgamma, log, pi
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.columns import is_finite
from sparkfit.functions.special import digamma_one
from sparkfit.operators.blocks import TASK_NUMBERS, Blocks, Steps
from sparkfit.operators.student_t import NU_CAP, default_start, solve_nu_one

DAY = 86_400_000_000.0  # microseconds
PLAIN_STEPS = 30
MAX_ROUNDS = 1000
# How far from rest a fit may end, in standard errors.
REST = 1e-3

FIT_SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("centre", T.DoubleType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("level", "slope", "slope_se", "sigma", "nu", "loglik")]])


class Line(NamedTuple):
    """A line through the mean time ``centre`` (microseconds), with noise; infinite ``nu`` weighs all rows alike."""

    centre: float
    level: float
    slope: float
    sigma: float
    nu: float


class Sums(NamedTuple):
    """Sums over the rows: of t and t², and with weights u of 1, t, t², residuals r, r·t and r², then two logarithms."""

    n: float
    t: float
    tt: float
    u: float
    ut: float
    utt: float
    ur: float
    urt: float
    urr: float
    log_scale: float
    log_density: float

    def loglik(self, at: Line) -> float:
        constant = lgamma((at.nu + 1) / 2) - lgamma(at.nu / 2) - log(at.nu * pi) / 2 - log(at.sigma)
        return float(self.n * constant - (at.nu + 1) / 2 * self.log_density)

    def line_shift(self) -> tuple[float, float]:
        """Changes of level and slope that the weighted least squares ask for."""
        det = self.u * self.utt - self.ut**2
        return (self.utt * self.ur - self.ut * self.urt) / det, (self.u * self.urt - self.ut * self.ur) / det


def _row_sums(m: np.ndarray, at: Line) -> np.ndarray:
    t = (m[:, 0] - at.centre) / DAY
    r = m[:, 1] - at.level - at.slope * t
    if np.isinf(at.nu):
        u, logs = np.ones(len(r)), (0.0, 0.0)
    else:
        d = (r / at.sigma) ** 2
        u, logs = (at.nu + 1) / (at.nu + d), (np.log((at.nu + d) / 2).sum(), np.log1p(d / at.nu).sum())
    return np.array([len(r), t.sum(), t @ t, u.sum(), u @ t, u @ (t * t), u @ r, u @ (r * t), u @ (r * r), *logs])


def _updated(at: Line, sums: Sums) -> Line:
    level, slope = sums.line_shift()
    c = (sums.u + sums.log_scale) / sums.n - digamma_one((at.nu + 1) / 2)
    return Line(at.centre, at.level + level, at.slope + slope, float(np.sqrt(sums.urr / sums.n)), solve_nu_one(c, at.nu + 1))


def _steps(min_rows: int) -> Steps:
    sums = Sums(*(yield Line(0.0, 0.0, 0.0, 1.0, np.inf)))
    n = int(sums.n)
    if n < min_rows:
        return []
    centre, level = sums.t * DAY / n, sums.ur / n
    sums = Sums(*(yield Line(centre, level, 0.0, 1.0, np.inf)))
    centre, variance, scale = centre + sums.t * DAY / n, sums.urr / n, np.sqrt(sums.urr / n) + abs(level)
    none = [(n, float(centre), *[None] * 6)]
    times = sums.tt - sums.t**2 / n
    if times < 1e-24:
        return none
    shift = sums.line_shift()
    sums = Sums(*(yield Line(centre, level + shift[0] + shift[1] * sums.t / n, shift[1], 1.0, np.inf)))
    if sums.urr <= n * (1e-12 * scale) ** 2:
        return none

    mean, sigma, nu = default_start(level, variance)
    at = Line(centre, float(mean), 0.0, float(sigma), min(float(nu), NU_CAP))
    sums = Sums(*(yield at))
    usable = lambda line: np.all(np.isfinite(line)) and line.sigma > 1e-12 * scale
    for _ in range(PLAIN_STEPS):
        at = _updated(at, sums)
        if not usable(at):
            return none
        sums = Sums(*(yield at))

    # Steps are compared in units of the noise; scale and degrees of freedom by their logarithms.
    def place(line: Line, sigma: float) -> np.ndarray:
        return np.array([line.level / sigma, line.slope * np.sqrt(times / n) / sigma, np.log(line.sigma), np.log(line.nu)])

    for _ in range(MAX_ROUNDS):
        once = _updated(at, sums)
        if not usable(once):
            return none
        once_sums = Sums(*(yield once))
        twice = _updated(once, once_sums)
        if not usable(twice):
            return none
        points = [place(line, at.sigma) for line in (at, once, twice)]
        step, bend = points[1] - points[0], points[2] - 2 * points[1] + points[0]
        length, turn = np.linalg.norm(step), np.linalg.norm(bend)
        rest = REST / np.sqrt(n)
        if length <= 1e-12 or length <= rest and length**2 <= rest * turn:
            at, sums = once, once_sums
            break
        factor = max(length / turn, 1.0) if turn else 1.0
        far = points[0] + 2 * factor * step + factor**2 * bend
        with np.errstate(over="ignore"):
            ahead = Line(centre, far[0] * at.sigma, far[1] * at.sigma / np.sqrt(times / n), np.exp(far[2]), min(np.exp(far[3]), NU_CAP))
        if factor > 1 and usable(ahead) and ahead.nu > 0:
            ahead_sums = Sums(*(yield ahead))
            if ahead_sums.loglik(ahead) >= once_sums.loglik(once):
                at, sums = ahead, ahead_sums
                continue
        at, sums = twice, Sums(*(yield twice))
    error = at.sigma * np.sqrt((at.nu + 3) / ((at.nu + 1) * times))
    return [(n, *map(float, (centre, at.level, at.slope, error, at.sigma, at.nu, sums.loglik(at))))]


def fit_trends(df: DataFrame, value: str, time: str, by: Sequence[str], min_rows: int = 10, task_numbers: int = TASK_NUMBERS) -> DataFrame:
    """One row per group: n, centre (mean time, microseconds since 1970), level, slope per day, slope_se, sigma, nu and loglik.

    Rows without a time or a finite value don't count; groups with fewer than
    ``min_rows`` others are left out. Groups whose times are all equal or whose
    values lie exactly on a line have only n and centre.
    """
    rows = df.where(is_finite(value) & F.col(time).isNotNull())
    rows = rows.select(*by, F.unix_micros(time).cast("double").alias("_t"), F.col(value).cast("double").alias("_v"))
    with Blocks(rows, lambda pdf: pdf[["_t", "_v"]].to_numpy(float), by) as blocks:
        return blocks.fit_groups(lambda: _steps(min_rows), _row_sums, FIT_SCHEMA, task_numbers)


def without_trend(df: DataFrame, value: str, time: str, fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` with slope·t taken out of ``value``; groups without a slope keep their values."""
    slopes = fits.where("slope is not null").select(*[F.col(k).alias(f"_{k}") for k in by], F.col("slope").alias("_slope"), F.col("centre").alias("_centre"))
    drift = F.col("_slope") * (F.unix_micros(time) - F.col("_centre")) / DAY
    joined = df.join(slopes, [df[k].eqNullSafe(slopes[f"_{k}"]) for k in by], "left")
    return joined.withColumn(value, F.col(value) - F.coalesce(drift, F.lit(0.0))).select(*df.columns)
