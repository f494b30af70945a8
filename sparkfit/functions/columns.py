"""Column helpers shared by the operators; all are built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(c: Column | str) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(c), c)


def valid_vector(c: Column | str, length: int | None = None) -> Column:
    """True for a non-null array whose elements are all finite.

    With ``length`` the array must also have exactly that many elements.
    """
    c = F.col(c) if isinstance(c, str) else c
    ok = c.isNotNull() & F.forall(c, lambda e: is_finite(e))
    if length is not None:
        ok = ok & (F.size(c) == F.lit(length))
    return F.coalesce(ok, F.lit(False))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero (ANSI mode would raise)."""
    return F.try_divide(a, b)


def dot(a: Column | str, coefficients: list[float]) -> Column:
    """Dot product of an array column with fixed coefficients."""
    a = F.col(a) if isinstance(a, str) else a
    total = F.lit(0.0)
    for i, b in enumerate(coefficients):
        total = total + a.getItem(i) * F.lit(float(b))
    return total
