"""Row preparation: rounding, labelled rows, fixed-length feature checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.functions.columns import is_finite, valid_vector


def quantize_column(x: Column, digits: int = 4) -> Column:
    """Round half away from zero on the decimal value; non-finite passes through.

    The double is converted to its shortest decimal form first, so 0.00005
    rounds to 0.0001 rather than following its binary approximation.
    """
    as_dec = x.cast("string").try_cast("decimal(38,18)")
    rounded = F.coalesce(F.round(as_dec, digits).cast("double"), F.round(x, digits))
    return F.when(is_finite(x), rounded).otherwise(x)


def quantize(df: DataFrame, col: str, digits: int = 4, out: str | None = None) -> DataFrame:
    """Add (or replace) a column with ``col`` rounded to ``digits`` decimals."""
    return df.withColumn(out or col, quantize_column(F.col(col), digits))


def to_labeled(df: DataFrame, label: str, features: str, length: int, keep=("row_id",)) -> DataFrame:
    """Rows with a non-null label and exactly ``length`` finite features."""
    ok = F.col(label).isNotNull() & valid_vector(features, length)
    return df.where(ok).select(*keep, F.col(label).alias("label"), F.col(features).alias("features"))


REJECTION_REASONS = ("null_label", "null_list", "wrong_length", "bad_element")


def rejection_reason(label: str, features: str, length: int) -> Column:
    """Why a row cannot become a labelled observation (NULL when it can)."""
    f = F.col(features)
    return (F.when(F.col(label).isNull(), F.lit("null_label"))
            .when(f.isNull(), F.lit("null_list"))
            .when(F.size(f) != length, F.lit("wrong_length"))
            .when(~F.forall(f, lambda e: is_finite(e)), F.lit("bad_element")))
