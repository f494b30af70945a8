"""Rows packed into matrices, for fits that read the same rows in every step.

A fit packs its rows once and keeps the packed blocks on the executors. It is
written as a generator: it yields the parameters of a step, is sent the sums
over all rows at these parameters, and returns its result. Then

- rows that fit in one task are fitted there to the end, with all groups side
  by side and no exchange between steps;
- larger groups stay spread over all tasks. Every step turns each block into one
  vector of sums with NumPy and adds the vectors in Spark, for all such groups
  at once. A task passes on one vector per group, however many rows it holds.

Both ways run the same code and give the same fit up to rounding.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Generator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table

# Numbers that a task gathers before it passes blocks on: 8 MB.
BLOCK_NUMBERS = 1_000_000

# Numbers of a group that one task may hold to fit it alone: 32 MB.
TASK_NUMBERS = 4_000_000

ROWS, DATA = "_rows", "_data"

# Yields parameters, is sent the sums at them, returns the result.
Steps = Generator[Any, np.ndarray, Any]
Sums = Callable[[np.ndarray, Any], np.ndarray]


class Blocks:
    """Packed rows of a table, by group; use it in a ``with`` statement to free the memory at the end."""

    def __init__(self, df: DataFrame, matrix: Callable[[pd.DataFrame], np.ndarray], by: Sequence[str] = (),
                 numbers: int = BLOCK_NUMBERS, keep: bool = True):
        """``matrix`` turns a batch of rows into one line of numbers each; NULL keys form groups of their own.

        Blocks that are read only once needn't be kept in memory.
        """
        self.by = list(by)
        self.spark = df.sparkSession
        self.key_fields = [df.schema[k] for k in self.by]
        by = self.by

        def pack(batches):
            held: dict[tuple, list[np.ndarray]] = {}
            size = 0
            for pdf in batches:
                if not len(pdf):
                    continue
                m = np.ascontiguousarray(matrix(pdf), dtype=float)
                for key, rows in _groups(pdf, by):
                    held.setdefault(key, []).append(m[rows])
                size += m.size
                if size >= numbers:
                    yield _frame(held, by)
                    held, size = {}, 0
            if held:
                yield _frame(held, by)

        schema = T.StructType([*self.key_fields, T.StructField(ROWS, T.IntegerType()), T.StructField(DATA, T.BinaryType())])
        self.packed = df.mapInPandas(pack, schema)
        if keep:
            self.packed = self.packed.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_) -> None:
        self.packed.unpersist()

    def fit(self, steps: Callable[[], Steps], sums: Sums, task_numbers: int = TASK_NUMBERS) -> Any:
        """Run one fit over all rows of blocks without groups; None where there are no rows.

        ``sums(matrix, parameters)`` is what a step adds up over the rows.
        """
        size = self._numbers().first()["size"]
        if not size:
            return None
        if size > task_numbers:
            return self._fit_spread(steps, sums, [()])[()]

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"value": [pickle.dumps(_fit_here(steps, sums, pdf))]})

        return pickle.loads(self.packed.groupBy().applyInPandas(run, "value binary").first()["value"])

    def fit_groups(self, steps: Callable[[], Steps], sums: Sums, schema: T.StructType,
                   task_numbers: int = TASK_NUMBERS) -> DataFrame:
        """Run one fit for each group; each returns a list of rows of ``schema``, which follow the group's keys."""
        by, result = self.by, T.StructType([*self.key_fields, *schema.fields])
        large = [tuple(row[k] for k in by) for row in self._numbers().where(F.col("size") > task_numbers).collect()]
        small = self.packed
        if large:
            keys = self.spark.createDataFrame(large, T.StructType(self.key_fields)).withColumnsRenamed({k: f"_{k}" for k in by})
            small = small.join(F.broadcast(keys), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in by], "left_anti")

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            key = _plain_keys(pdf.iloc[:1], by)[0]
            return pd.DataFrame([(*key, *row) for row in _fit_here(steps, sums, pdf)], columns=result.fieldNames())

        # The number is explicit so that small inputs aren't merged into a single task.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        fits = small.repartition(tasks, *by).groupBy(*by).applyInPandas(run, result)
        if large:
            found = self._fit_spread(steps, sums, large)
            fits = fits.unionByName(self.spark.createDataFrame([(*k, *row) for k, rows in found.items() for row in rows], result))
        return write_table(fits, work_path(self.spark, "block_fits"))

    def totals(self, sums: Callable[[np.ndarray], np.ndarray]) -> dict[tuple, np.ndarray]:
        """Add up ``sums(matrix)`` over the rows of each group; without groups the key is ``()``."""
        return self._add(lambda m, _: sums(m), None)

    def _numbers(self) -> DataFrame:
        return self.packed.groupBy(*self.by).agg(F.sum(F.octet_length(DATA) / 8).cast("long").alias("size"))

    def _fit_spread(self, steps: Callable[[], Steps], sums: Sums, keys: Sequence[tuple]) -> dict[tuple, Any]:
        """Advance the fits of several groups together, with one pass over the blocks for each step."""
        fits = {key: steps() for key in keys}
        params = {key: next(fit) for key, fit in fits.items()}
        results = {}
        while params:
            for key, total in self._add(sums, params).items():
                try:
                    params[key] = fits[key].send(total)
                except StopIteration as end:
                    results[key] = end.value
                    del params[key]
        return results

    def _add(self, sums: Sums, params: dict[tuple, Any] | None) -> dict[tuple, np.ndarray]:
        """The sums of each group at its parameters; of all groups where there are none."""
        by = self.by

        def partial(batches):
            totals: dict[tuple, np.ndarray] = {}
            for pdf in batches:
                for key, m in _matrices(pdf, by):
                    if params is None or key in params:
                        found = sums(m, params and params[key])
                        totals[key] = totals[key] + found if key in totals else found
            if totals:
                yield pd.DataFrame([[*key, v.tolist()] for key, v in totals.items()], columns=[*by, "vec"])

        schema = T.StructType([*self.key_fields, T.StructField("vec", T.ArrayType(T.DoubleType()))])
        added = (self.packed.mapInPandas(partial, schema).select(*by, F.posexplode("vec").alias("pos", "v"))
                 .groupBy(*by, "pos").agg(F.sum("v").alias("v")))
        found: dict[tuple, dict[int, float]] = {}
        for *key, pos, v in added.collect():
            found.setdefault(tuple(key), {})[pos] = v
        return {key: np.array([v[pos] for pos in range(len(v))]) for key, v in found.items()}


def _fit_here(steps: Callable[[], Steps], sums: Sums, pdf: pd.DataFrame) -> Any:
    """Run a fit over the blocks of one group in this task."""
    matrices = [m for _, m in _matrices(pdf, [])]
    fit = steps()
    params = next(fit)
    while True:
        try:
            params = fit.send(sum(sums(m, params) for m in matrices))
        except StopIteration as end:
            return end.value


def _matrices(pdf: pd.DataFrame, by: list[str]):
    for key, rows, data in zip(_plain_keys(pdf, by), pdf[ROWS], pdf[DATA]):
        yield key, np.frombuffer(data).reshape(rows, -1)


def _plain_keys(pdf: pd.DataFrame, by: list[str]) -> list[tuple]:
    """The keys as Python values, missing ones as None."""
    if not by:
        return [()] * len(pdf)
    return list(zip(*[[None if pd.isna(v) else v for v in pdf[k].astype(object)] for k in by]))


def _groups(pdf: pd.DataFrame, by: list[str]):
    if not by:
        return [((), slice(None))]
    found = pdf.groupby(by, sort=False, dropna=False).indices.values()
    keys = _plain_keys(pdf.iloc[[rows[0] for rows in found]], by)
    return list(zip(keys, found))


def _frame(held: dict[tuple, list[np.ndarray]], by: list[str]) -> pd.DataFrame:
    rows = []
    for key, parts in held.items():
        m = np.concatenate(parts)
        rows.append([*key, len(m), m.tobytes()])
    return pd.DataFrame(rows, columns=[*by, ROWS, DATA])
