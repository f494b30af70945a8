"""Jobs over the tables: checks by DuckDB, known answers and bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.plans import design


def test_doc_quality_logistic_known_answer(spark, sf001):
    got = {r["term"]: r["coefficient"] for r in design.doc_quality_logistic(spark, sf001).collect()}
    assert round(got["intercept"], 5) == -24.67061
    assert round(got["log_chars"], 5) == 0.11413
    assert round(got["letter_share"], 5) == 35.09098


def test_least_squares_residual_laws(spark, sf001):
    res = design.linear_residuals(spark, sf001).join(design.regression_rows(spark, sf001), "row_id")
    rows = res.where(F.col("fitted").isNotNull()).select("residual", "features").collect()
    r = np.array([row["residual"] for row in rows])
    x = np.array([row["features"] for row in rows])
    assert abs(r.sum()) < 1e-6 * len(r)
    assert np.all(np.abs(x.T @ r) < 1e-6 * len(r))


def test_wild_bootstrap_bounds(spark, sf001):
    reps = design.wild_bootstrap_replicates(spark, sf001, replicates=20)
    z = reps.where(F.col("residual") != 0).select(((F.col("y_star") - F.col("fitted")) / F.col("residual")).alias("z"))
    s = z.agg(F.count("z").alias("n"), F.avg("z").alias("m"), F.var_samp("z").alias("v")).first()
    assert abs(s["m"]) < 4 / math.sqrt(s["n"])
    assert abs(s["v"] - 1) < 6 * math.sqrt(2 / s["n"])


def test_blocked_text_example(spark):
    df = spark.createDataFrame([(1.5, [1.0, 2.0, 3.0, 4.0])], "y double, f array<double>")
    blocks = F.transform(F.sequence(F.lit(0), F.lit(1)), lambda b: F.array_join(
        F.transform(F.slice("f", b * 2 + 1, 2), lambda v: design.fixed_decimal(v)), " "))
    line = df.select(F.concat_ws(",", design.fixed_decimal(F.col("y")), F.array_join(blocks, ",")).alias("l")).first()
    assert line["l"] == "1.5000,1.0000 2.0000,3.0000 4.0000"
    neg = spark.createDataFrame([(-0.00001,)], "v double").select(design.fixed_decimal(F.col("v")).alias("s")).first()
    assert neg["s"] == "0.0000"
