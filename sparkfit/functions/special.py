"""Special functions on NumPy arrays: log-gamma, digamma and the Beta law.

Spark SQL has no digamma and no Beta quantile, so the fits evaluate these
per parameter row (on the driver, one value per group) and the posterior
summaries evaluate them inside Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import math

import numpy as np

_HALF_LOG_2PI = 0.5 * np.log(2.0 * np.pi)


def lgamma(x):
    """ln Γ(x) for x > 0: shift by 8, then the Stirling series."""
    x = np.asarray(x, dtype=float)
    shift = np.zeros_like(x)
    z = x.copy()
    for _ in range(8):
        small = z < 8.0
        shift = shift + np.where(small, np.log(np.where(small, z, 1.0)), 0.0)
        z = np.where(small, z + 1.0, z)
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv * (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 * (1.0 / 1680))))
    return (z - 0.5) * np.log(z) - z + _HALF_LOG_2PI + series - shift


def digamma(x):
    """ψ(x) for x > 0: shift by 6, then the asymptotic series."""
    return _digamma(np.asarray(x, dtype=float), np.log)


def _digamma(z, log):
    acc = 0.0
    for _ in range(6):
        acc = acc - 1.0 / z
        z = z + 1.0
    inv = 1.0 / z
    inv2 = inv * inv
    series = (log(z) - 0.5 * inv
              - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132)))))
    return series + acc


def trigamma(x):
    """ψ′(x) for x > 0: shift by 6, then the asymptotic series."""
    return _trigamma(np.asarray(x, dtype=float))


def _trigamma(z):
    acc = 0.0
    for _ in range(6):
        acc = acc + 1.0 / (z * z)
        z = z + 1.0
    inv = 1.0 / z
    inv2 = inv * inv
    return acc + inv + 0.5 * inv2 + inv * inv2 * (1.0 / 6 - inv2 * (1.0 / 30 - inv2 * (1.0 / 42 - inv2 * (1.0 / 30 - inv2 * 5.0 / 66))))


def digamma_one(x: float) -> float:
    """ψ of a single number in plain floats, many times faster than with an array."""
    return _digamma(float(x), math.log)


def trigamma_one(x: float) -> float:
    return _trigamma(float(x))


def log_beta(a, b):
    return lgamma(a) + lgamma(b) - lgamma(np.asarray(a) + np.asarray(b))


def _beta_cf(x, a, b, max_iter=20000, eps=1e-15):
    """Continued fraction of the incomplete Beta (modified Lentz), vectorised."""
    tiny = 1e-300
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones(x.shape, dtype=bool)
    for m in range(1, max_iter + 1):
        if not active.any():
            break
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d_ = 1.0 + aa * d
        d_ = np.where(np.abs(d_) < tiny, tiny, d_)
        c_ = 1.0 + aa / c
        c_ = np.where(np.abs(c_) < tiny, tiny, c_)
        d_ = 1.0 / d_
        h_ = h * d_ * c_
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d2 = 1.0 + aa * d_
        d2 = np.where(np.abs(d2) < tiny, tiny, d2)
        c2 = 1.0 + aa / c_
        c2 = np.where(np.abs(c2) < tiny, tiny, c2)
        d2 = 1.0 / d2
        delta = d2 * c2
        h_ = h_ * delta
        d = np.where(active, d2, d)
        c = np.where(active, c2, c)
        h = np.where(active, h_, h)
        active = active & (np.abs(delta - 1.0) > eps)
    return h


def beta_cdf(x, a, b):
    """Regularised incomplete Beta I_x(a, b), vectorised over arrays."""
    x, a, b = np.broadcast_arrays(np.asarray(x, float), np.asarray(a, float), np.asarray(b, float))
    x = x.astype(float).copy()
    out = np.where(x <= 0.0, 0.0, 1.0)
    inside = (x > 0.0) & (x < 1.0)
    if not inside.any():
        return out
    xi, ai, bi = x[inside], a[inside], b[inside]
    log_front = ai * np.log(xi) + bi * np.log1p(-xi) - log_beta(ai, bi)
    flip = xi > (ai + 1.0) / (ai + bi + 2.0)
    xs = np.where(flip, 1.0 - xi, xi)
    as_ = np.where(flip, bi, ai)
    bs = np.where(flip, ai, bi)
    cf = _beta_cf(xs, as_, bs)
    front = np.exp(log_front)
    direct = front * cf / as_
    out_inside = np.where(flip, 1.0 - direct, direct)
    out[inside] = np.clip(out_inside, 0.0, 1.0)
    return out


def beta_ppf(p, a, b, iterations=100):
    """Quantile of Beta(a, b): safeguarded Newton steps on the CDF."""
    p, a, b = np.broadcast_arrays(np.asarray(p, float), np.asarray(a, float), np.asarray(b, float))
    p, a, b = p.astype(float), a.astype(float), b.astype(float)
    lo = np.zeros_like(p)
    hi = np.ones_like(p)
    mean = a / (a + b)
    sd = np.sqrt(a * b / ((a + b) ** 2 * (a + b + 1.0)))
    z = np.sqrt(2.0) * _erfinv(2.0 * p - 1.0)
    x = np.clip(mean + z * sd, 1e-12, 1.0 - 1e-12)
    lb = log_beta(a, b)
    for _ in range(iterations):
        f = beta_cdf(x, a, b) - p
        lo = np.where(f < 0, x, lo)
        hi = np.where(f > 0, x, hi)
        log_pdf = (a - 1.0) * np.log(x) + (b - 1.0) * np.log1p(-x) - lb
        pdf = np.exp(log_pdf)
        with np.errstate(divide="ignore", invalid="ignore"):
            step = f / pdf
        newton = x - step
        bad = ~np.isfinite(newton) | (newton <= lo) | (newton >= hi)
        new_x = np.where(bad, 0.5 * (lo + hi), newton)
        done = np.abs(new_x - x) <= 1e-15 * np.maximum(1.0, np.abs(x))
        x = new_x
        if done.all():
            break
    return x


def _erfinv(y):
    """Inverse error function (Giles 2010 single-precision start, two Newton steps)."""
    y = np.clip(np.asarray(y, float), -1 + 1e-16, 1 - 1e-16)
    w = -np.log((1.0 - y) * (1.0 + y))
    small = w < 5.0
    ws = w - 2.5
    p1 = 2.81022636e-08
    for c in (3.43273939e-07, -3.5233877e-06, -4.39150654e-06, 0.00021858087,
              -0.00125372503, -0.00417768164, 0.246640727, 1.50140941):
        p1 = c + p1 * ws
    wl = np.sqrt(np.maximum(w, 0.0)) - 3.0
    p2 = -0.000200214257
    for c in (0.000100950558, 0.00134934322, -0.00367342844, 0.00573950773,
              -0.0076224613, 0.00943887047, 1.00167406, 2.83297682):
        p2 = c + p2 * wl
    x = np.where(small, p1, p2) * y
    from math import erf, pi, sqrt
    verf = np.vectorize(erf)
    for _ in range(2):
        x = x - (verf(x) - y) / (2.0 / sqrt(pi) * np.exp(-x * x))
    return x


def beta_summary(alpha, beta):
    """Mean, sd and central 95% interval of Beta(alpha, beta)."""
    alpha = np.asarray(alpha, float)
    beta = np.asarray(beta, float)
    total = alpha + beta
    mean = alpha / total
    sd = np.sqrt(alpha * beta / (total * total * (total + 1.0)))
    q025 = beta_ppf(np.full_like(alpha, 0.025), alpha, beta)
    q975 = beta_ppf(np.full_like(alpha, 0.975), alpha, beta)
    return mean, sd, q025, q975


def _tail(ratio, start: int, stop: int, step: int, chunk: int = 65536) -> float:
    """Sum of the products of ``ratio`` from ``start`` towards ``stop``; the ratios fall."""
    total, last = 0.0, 1.0
    for low in range(start, stop, step * chunk):
        i = np.arange(low, stop, step, dtype=float)[:chunk]
        factors = ratio(i)
        with np.errstate(over="ignore"):
            terms = last * np.cumprod(factors)
        total, last = total + terms.sum(), terms[-1]
        if factors[-1] < 1 and last <= 1e-18 * total:
            break
    return total


def hypergeometric_cdf(x: int, total: int, marked: int, drawn: int) -> float:
    """Probability of at most ``x`` marked ones among ``drawn`` of ``total``, of which ``marked`` are marked.

    All probabilities are taken relative to that of exactly ``x``, so that no
    large factorials are needed.
    """
    rest = total - marked - drawn
    below = 1.0 + _tail(lambda i: i * (rest + i) / ((marked - i + 1) * (drawn - i + 1)), x, max(0, -rest), -1)
    above = _tail(lambda i: (marked - i) * (drawn - i) / ((i + 1) * (rest + i + 1)), x, min(marked, drawn), 1)
    return float(below / (below + above))
