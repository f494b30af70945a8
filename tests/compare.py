"""Compare a Spark result with rows from another engine, key by key."""

import datetime
import math
import os

import duckdb


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "is_finite") and not isinstance(v, float):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_equal(spark_rows, other_rows, columns, digits=6, rel=1e-9):
    """Sort both sides and compare values, floats to ``digits`` decimals or ``rel``."""
    a = sorted((tuple(r[c] for c in columns) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in other_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, va, vb in zip(columns, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (c, ra, rb)
                    continue
                va, vb = float(va), float(vb)
                if math.isnan(va) or math.isnan(vb):
                    assert math.isnan(va) and math.isnan(vb), (c, ra, rb)
                    continue
                if math.isinf(va) or math.isinf(vb):
                    assert va == vb, (c, ra, rb)
                    continue
                assert abs(va - vb) <= max(10 ** -digits, rel * max(abs(va), abs(vb))), (c, ra, rb)
            else:
                assert _norm(va, digits) == _norm(vb, digits), (c, ra, rb)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else "%020.6f" % v
                                            if isinstance(v, float) and math.isfinite(v) else str(v))
                 for v in row)


def duck(folder: str):
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(folder, name)}'")
    return con
