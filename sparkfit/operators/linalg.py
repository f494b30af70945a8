"""Per-group vector sums for regression: Gram matrices, gradients and Hessians.

Each task turns an Arrow batch into a NumPy matrix, reduces it to one
vector of sums per group (``XᵀX`` upper triangle, ``Xᵀy``, gradient...) and
emits that vector; Spark then adds the vectors per group with an ordinary
aggregate. A task therefore sends one small row per group it saw, however
many rows a group has, and the driver receives one vector per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A row's vector can be many times as wide as the row, so few are held at a time.
ROWS_AT_ONCE = 1000


def stack(values: pd.Series) -> np.ndarray:
    """An Arrow array column as a 2-D float matrix."""
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=float) for v in values.to_numpy()])


def sum_vectors(df: DataFrame, keys: Sequence[str], row_vectors: Callable[[pd.DataFrame], np.ndarray],
                width: int) -> dict:
    """Sum ``row_vectors(batch)`` (shape rows × width) per group.

    Returns ``{key tuple: vector}``; without keys the single key is ``()``.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField("vec", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        total, seen = np.zeros(width), False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if keys:
                m, out = row_vectors(pdf), []
                for key, idx in pdf.groupby(keys, sort=False, dropna=False).indices.items():
                    key = key if isinstance(key, tuple) else (key,)
                    out.append(list(key) + [m[idx].sum(axis=0).tolist()])
                yield pd.DataFrame(out, columns=keys + ["vec"])
            else:
                for lo in range(0, len(pdf), ROWS_AT_ONCE):
                    total += row_vectors(pdf.iloc[lo:lo + ROWS_AT_ONCE]).sum(axis=0)
                seen = True
        if seen:
            yield pd.DataFrame({"vec": [total.tolist()]})

    sums = (df.mapInPandas(partial, schema)
            .select(*keys, F.posexplode("vec").alias("pos", "v"))
            .groupBy(*keys, "pos").agg(F.sum("v").alias("v")))
    result: dict = {}
    for r in sums.collect():
        key = tuple(r[k] for k in keys)
        vec = result.setdefault(key, np.zeros(width))
        vec[r["pos"]] = r["v"]
    return result


def triu_size(p: int) -> int:
    return p * (p + 1) // 2


def unpack_sym(vec: np.ndarray, p: int) -> np.ndarray:
    """Symmetric p×p matrix from its packed upper triangle."""
    m = np.zeros((p, p))
    iu = np.triu_indices(p)
    m[iu] = vec
    m[(iu[1], iu[0])] = vec
    return m


def gram_rows(z: np.ndarray) -> np.ndarray:
    """Per-row packed upper triangle of z zᵀ."""
    iu = np.triu_indices(z.shape[1])
    return z[:, iu[0]] * z[:, iu[1]]


def full_rank(m: np.ndarray, rcond: float = 1e-10) -> bool:
    if not np.all(np.isfinite(m)):
        return False
    s = np.linalg.svd(m, compute_uv=False)
    return bool(s.size and s[-1] > rcond * s[0])
