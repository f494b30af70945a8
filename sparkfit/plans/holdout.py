"""Models of design rows whose penalty is chosen on later rows."""

from __future__ import annotations

import datetime
import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.columns import is_finite
from sparkfit.operators import lasso
from sparkfit.operators.blocks import Blocks
from sparkfit.operators.linalg import stack
from sparkfit.operators.ranking import area_under_curve
from sparkfit.operators.regression import logistic_losses, penalised_logistic
from sparkfit.plans.design import K, classification_rows, regression_rows
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table

CUTOFF = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)

# Every feature, and every product of two different ones, by the numbers of the features.
PRODUCTS = list(itertools.combinations(range(K), 2))
TERMS = [(0, 0), *[(0, j + 1) for j in range(K)], *[(i + 1, j + 1) for i, j in PRODUCTS]]


def logistic_holdout_job(spark: SparkSession, folder: str, cutoff: datetime.datetime = CUTOFF,
                         penalties: tuple[float, ...] = (0.01, 0.1, 1.0), table_path: str | None = None) -> DataFrame:
    """Fit the outcome model before ``cutoff`` for each penalty and judge it on the rows since then.

    ``log_loss`` tells how good the probabilities are, ``auc`` how well they
    order the rows. The intercept and weights of the penalty with the lowest loss are
    written as the table ``table_path`` (reg, index, coefficient), which stays
    empty if there is no outcome to learn or no row to judge.
    """
    rows = classification_rows(spark, folder).select("outcome", "features", (F.col("recorded_at") >= F.lit(cutoff)).alias("late"))
    counts = {(r["late"], r["outcome"]): r["count"] for r in rows.groupBy("late", "outcome").count().collect()}
    n_train, n_test = (counts.get((late, 0), 0) + counts.get((late, 1), 0) for late in (False, True))
    schema = "reg double, n_train long, n_test long, log_loss double, auc double, best boolean"
    path = table_path or work_path(spark, "logistic_holdout")
    if not (n_test and (False, 0) in counts and (False, 1) in counts):
        write_table(spark.createDataFrame([], "reg double, index int, coefficient double"), path)
        return spark.createDataFrame([(float(reg), n_train, n_test, None, None, None) for reg in penalties], schema)

    models = penalised_logistic(rows.where(~F.col("late")), "outcome", "features", K, penalties)
    scored = write_table(logistic_losses(rows.where("late"), "outcome", "features", models), work_path(spark, "holdout_scores"))
    losses = {r["reg"]: r["loss"] for r in scored.groupBy("reg").agg(F.avg("loss").alias("loss")).collect()}
    areas = {r["reg"]: r["auc"] for r in area_under_curve(scored, "reg", "p", "label").collect()}
    best = min(penalties, key=lambda reg: (losses[reg], -reg))
    write_table(spark.createDataFrame([(float(best), i, float(v)) for i, v in enumerate(models[best])],
                                      "reg double, index int, coefficient double"), path)
    return spark.createDataFrame([(float(reg), n_train, n_test, losses[reg], areas[reg], reg == best) for reg in penalties], schema)


def sparse_linear_job(spark: SparkSession, folder: str, cutoff: datetime.datetime = CUTOFF,
                      penalties: tuple[float, ...] = (0.01, 0.02, 0.05, 0.1, 0.2)) -> DataFrame:
    """Which features, and products of two features, drive the response.

    Rows before ``cutoff`` fit one model per penalty, later rows judge them. A
    row of the result is one term: i < j number the multiplied features, i = 0
    means feature j alone, and i = j = 0 the intercept.
    """
    rows = regression_rows(spark, folder).where(is_finite("y")).select(
        "y", "features", (F.col("recorded_at") >= F.lit(cutoff)).alias("late"))
    left, right = np.array(PRODUCTS).T

    def sums(m: np.ndarray) -> np.ndarray:
        total = np.zeros((len(TERMS) + 1,) * 2)
        for part in np.array_split(m, len(m) // 10_000 + 1):
            x = part[:, :K]
            z = np.column_stack([np.ones(len(x)), x, x[:, left] * x[:, right], part[:, K]])
            total += z.T @ z
        return total.ravel()

    blocks = Blocks(rows, lambda pdf: np.column_stack([stack(pdf["features"]), pdf["y"].to_numpy(float)]), ["late"], keep=False)
    moments = {late: lasso.Moments(v.reshape(len(TERMS) + 1, -1)) for (late,), v in blocks.totals(sums).items()}
    found, model = [], None
    for reg in sorted(penalties, reverse=True) if False in moments else []:
        model = lasso.fit(moments[False], reg, model)
        error = moments[True].squared_error(model) if True in moments else None
        found += [(float(reg), *term, float(v), error) for term, v in zip(TERMS, model)]
    lowest = min(((error, -reg) for reg, _, _, _, error in found if error is not None), default=(None, 0.0))
    return spark.createDataFrame([(*row, None if row[-1] is None else row[0] == -lowest[1]) for row in found],
                                 "reg double, i int, j int, coefficient double, test_mse double, best boolean")
