"""Repeatable random numbers keyed by row identity.

``rand()`` and ``randn()`` depend on how rows fall into partitions, so a
retried task or a different cluster layout would draw different numbers.
Here a draw is a pure function of (seed, stream, keys): a 64-bit xxhash of
those values, of which the low 52 bits give a uniform in (0, 1). Normals
come from Box–Muller over two streams. All of it is built-in expressions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 52


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def keyed_uniform(seed: int, stream: int, *keys) -> Column:
    """Uniform on the open interval (0, 1), fixed by seed, stream and keys."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), *[_c(k) for k in keys])
    bits = F.pmod(h, F.lit(_MANTISSA))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))


def keyed_normal(seed: int, stream: int, *keys) -> Column:
    """Standard normal draw (Box–Muller on streams 2·stream and 2·stream+1)."""
    u1 = keyed_uniform(seed, 2 * stream, *keys)
    u2 = keyed_uniform(seed, 2 * stream + 1, *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


# Counter-based generator for the Markov chains, vectorised with NumPy:
# splitmix64 finalisation of (seed, key, chain, step, stream) packed into one
# 64-bit counter, so each chain's draws do not depend on which task or batch
# runs it.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_S11, _S27, _S30, _S31 = (np.uint64(k) for k in (11, 27, 30, 31))


def _mix(z: np.ndarray) -> np.ndarray:
    z = z ^ (z >> _S30)
    z *= _M1
    z ^= z >> _S27
    z *= _M2
    z ^= z >> _S31
    return z


def counter_state(seed: int, key: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """What the numbers of each (key, chain) pair start from, for :func:`state_uniform`."""
    with np.errstate(over="ignore"):
        z = _mix(np.asarray(key, dtype=np.int64).astype(np.uint64) * _GOLDEN + np.uint64(seed & 0xFFFFFFFF))
        return _mix(z ^ (np.asarray(chain, dtype=np.int64).astype(np.uint64) * _M1))


def state_uniform(state: np.ndarray, step: int | np.ndarray, stream: int | np.ndarray) -> np.ndarray:
    """Uniforms in (0, 1), one per state; every state may have a step and a stream of its own."""
    with np.errstate(over="ignore"):
        z = _mix(state ^ (np.asarray(step).astype(np.uint64) * _M2 + np.asarray(stream).astype(np.uint64)))
    bits = (z >> _S11).astype(np.float64)
    return (bits + 0.5) / float(1 << 53)


def counter_uniform(seed: int, key: np.ndarray, chain: np.ndarray, step: int | np.ndarray, stream: int) -> np.ndarray:
    """Uniforms in (0, 1), one per (key, chain) pair, for one step and stream; a column of steps gives a row for each."""
    return state_uniform(counter_state(seed, key, chain), step, stream)


def counter_normal(seed, key, chain, step, stream) -> np.ndarray:
    u1 = counter_uniform(seed, key, chain, step, 2 * stream)
    u2 = counter_uniform(seed, key, chain, step, 2 * stream + 1)
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)
