"""Regression jobs on the labelled design rows and on document features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.columns import valid_vector
from sparkfit.functions.keyed_random import counter_normal, keyed_normal
from sparkfit.operators import regression as reg
from sparkfit.operators.blocks import Blocks
from sparkfit.operators.linalg import stack, sum_vectors, triu_size, unpack_sym, gram_rows
from sparkfit.operators.prepare import REJECTION_REASONS, rejection_reason
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_lines
from sparkfit.sources.tables import read_table

K = 24


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "design_rows")


def regression_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a response and exactly 24 finite features."""
    return _rows(spark, folder).where(F.col("y").isNotNull() & valid_vector("features", K))


def classification_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a 0/1 outcome and exactly 24 finite features."""
    return _rows(spark, folder).where(F.col("outcome").isin(0, 1) & valid_vector("features", K))


def labeled_rows(spark: SparkSession, folder: str, rejected: Observation | None = None) -> DataFrame:
    """Validated labelled observations: label = y and the 24 features.

    ``rejected`` receives the number of rejected rows for each reason, counted
    in the pass that computes the result.
    """
    tagged = _rows(spark, folder).withColumn("reason", rejection_reason("y", "features", K))
    counts = [F.count(F.when(F.col("reason") == reason, 1)).alias(reason) for reason in REJECTION_REASONS]
    tagged = tagged.observe(rejected or Observation("rejected_rows"), *counts)
    return tagged.where(F.col("reason").isNull()).select(
        "row_id", "study_id", F.col("y").alias("label"), "outcome", "features")


def labeled_rows_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """How many design rows each validation check rejects."""
    tagged = _rows(spark, folder).select(rejection_reason("y", "features", K).alias("reason"))
    return tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def fixed_decimal(c, digits: int = 4):
    """Decimal text rounded half away from zero, no exponent, never '-0.0000'."""
    dec = c.cast("string").try_cast("decimal(38,18)")
    return F.round(dec, digits).cast(f"decimal(38,{digits})").cast("string")


def blocked_text_lines(spark: SparkSession, folder: str, block: int = 5, path: str | None = None) -> DataFrame:
    """Each valid row as 'y,b1,b2,...': feature blocks joined by commas, values by spaces."""
    rows = regression_rows(spark, folder)
    n_blocks = -(-K // block)
    blocks = F.transform(
        F.sequence(F.lit(0), F.lit(n_blocks - 1)),
        lambda b: F.array_join(F.transform(F.slice("features", b * block + 1, block), lambda v: fixed_decimal(v)), " "))
    line = F.concat_ws(",", fixed_decimal(F.col("y")), F.array_join(blocks, ","))
    out = rows.select("row_id", line.alias("line"))
    write_lines(out.select(F.col("line").alias("value")), path or work_path(spark, "blocked_text_lines"))
    return out


def design_gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Uncentred second moments XᵀX/n of the 24 features over valid rows, as (i, j) rows."""
    rows = _rows(spark, folder).where(valid_vector("features", K)).select("features")

    def vec(pdf):
        x = stack(pdf["features"])
        return np.hstack([np.ones((len(pdf), 1)), gram_rows(x)])

    sums = sum_vectors(rows, [], vec, 1 + triu_size(K)).get((), np.zeros(1 + triu_size(K)))
    n = int(round(sums[0]))
    m = unpack_sym(sums[1:], K) / n if n else np.full((K, K), np.nan)
    data = [(i, j, n, float(m[i, j])) for i in range(K) for j in range(K)]
    return spark.createDataFrame(data, "i int, j int, n bigint, value double")


def _coef_frame(spark, beta, extra: dict | None = None, p: int = K + 1):
    extra = extra or {}
    cols = list(extra)
    data = [tuple([i, None if beta is None else float(beta[i])] + [extra[c] for c in cols]) for i in range(p)]
    fields = [T.StructField("index", T.IntegerType()), T.StructField("coefficient", T.DoubleType())]
    types = {"n": T.LongType(), "sigma2": T.DoubleType(), "std_error": T.DoubleType(), "converged": T.BooleanType()}
    fields += [T.StructField(c, types.get(c, T.DoubleType())) for c in cols]
    return spark.createDataFrame(data, T.StructType(fields))


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of y on an intercept and the features, with residual variance."""
    g = reg.gram_by(regression_rows(spark, folder), "y", "features", K).get(())
    beta = reg.solve_ols(g) if g else None
    n = g.n if g else 0
    sigma2 = reg.rss(g, beta) / (n - (K + 1)) if beta is not None and n > K + 1 else None
    return _coef_frame(spark, beta, {"n": n, "sigma2": sigma2})


def ols_fit_by_study(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients per study (NULL below 26 rows or when rank-deficient)."""
    grams = reg.gram_by(regression_rows(spark, folder), "y", "features", K, by=["study_id"])
    data = []
    for (study,), g in sorted(grams.items()):
        beta = reg.solve_ols(g, min_rows=K + 2)
        data += [(study, i, None if beta is None else float(beta[i]), g.n) for i in range(K + 1)]
    return spark.createDataFrame(data, "study_id bigint, index int, coefficient double, n bigint")


def ridge_fit(spark: SparkSession, folder: str, penalty: float = 1.0) -> DataFrame:
    """Ridge coefficients with an unpenalised intercept; penalty 0 gives least squares."""
    g = reg.gram_by(regression_rows(spark, folder), "y", "features", K).get(())
    beta = reg.solve_ols(g, reg=penalty) if g else None
    return _coef_frame(spark, beta)


def _ols_beta(spark, folder):
    g = reg.gram_by(regression_rows(spark, folder), "y", "features", K).get(())
    return reg.solve_ols(g) if g else None


def _score_or_null(beta, features="features"):
    if beta is None:
        return F.lit(None).cast("double")
    return F.when(valid_vector(features, K), reg.linear_scores(None, features, beta))


def linear_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted value and residual of every design row under the least-squares fit."""
    beta = _ols_beta(spark, folder)
    fitted = _score_or_null(beta)
    return _rows(spark, folder).select("row_id", fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"))


def wild_bootstrap_replicates(spark: SparkSession, folder: str, replicates: int = 200, seed: int = 11) -> DataFrame:
    """``replicates`` wild-bootstrap responses per valid row: fitted + z·residual."""
    beta = _ols_beta(spark, folder)
    rows = regression_rows(spark, folder)
    fitted = _score_or_null(beta)
    scored = rows.select("row_id", fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"))
    reps = scored.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))))
    z = keyed_normal(seed, 0, F.col("replicate"), F.col("row_id"))
    return reps.select("replicate", "row_id", "fitted", "residual",
                       (F.col("fitted") + z * F.col("residual")).alias("y_star"))


def bootstrap_coef_errors(spark: SparkSession, folder: str, replicates: int = 200, seed: int = 11) -> DataFrame:
    """Wild-bootstrap mean and standard error of every least-squares coefficient.

    With the features fixed, a refit moves the coefficients by (XᵀX)⁻¹Xᵀ(z·r)
    for residuals r. One pass adds up Xᵀ(z·r) for all replicates together; no
    row is copied.
    """
    g = reg.gram_by(regression_rows(spark, folder), "y", "features", K).get(())
    beta = reg.solve_ols(g) if g else None
    if beta is None:
        return spark.createDataFrame([(i, None, None, None) for i in range(K + 1)],
                                     "index int, coefficient double, boot_mean double, boot_se double")
    matrix = lambda pdf: np.column_stack([reg.design(pdf, "features", True), pdf["y"], pdf["row_id"].to_numpy(np.int64).view(float)])

    def sums(m):
        x, ids = m[:, :K + 1], np.ascontiguousarray(m[:, -1]).view(np.int64)
        total = np.zeros((K + 1, replicates))
        for rows in np.array_split(np.arange(len(m)), len(m) * replicates // 1_000_000 + 1):
            z = counter_normal(seed, ids[rows, None], np.arange(replicates), 0, 0)
            total += (x[rows] * (m[rows, K + 1] - x[rows] @ beta)[:, None]).T @ z
        return total.ravel()

    noise = Blocks(regression_rows(spark, folder).select("row_id", "y", "features"), matrix, keep=False).totals(sums)[()]
    boots = beta + np.linalg.solve(g.xtx, noise.reshape(K + 1, replicates)).T
    mean = boots.mean(axis=0)
    se = boots.std(axis=0, ddof=1) if len(boots) > 1 else np.full(K + 1, np.nan)
    data = [(i, float(beta[i]), float(mean[i]), float(se[i])) for i in range(K + 1)]
    return spark.createDataFrame(data, "index int, coefficient double, boot_mean double, boot_se double")


def linear_fit_bootstrap_job(spark: SparkSession, folder: str, steps: int = 100, step: float = 1.0,
                             seed: int = 5) -> DataFrame:
    """Linear model by 100 gradient steps, every row scored, one wild-bootstrap draw."""
    rows = regression_rows(spark, folder)
    g = reg.gram_by(rows, "y", "features", K).get(())
    if g is None:
        beta = np.zeros(K + 1)
    else:
        beta, _ = reg.linear_gd_from_gram(g, step=step, max_iter=steps)
    finite = bool(np.all(np.isfinite(beta)))
    fitted = reg.linear_scores(None, "features", beta) if finite else F.lit(None).cast("double")
    fitted = F.when(F.abs(fitted) < F.lit(float("inf")), fitted)
    scored = rows.select("row_id", fitted.alias("fitted"), "y")
    residual = F.col("y") - F.col("fitted")
    z = keyed_normal(seed, 0, F.col("row_id"))
    return scored.select("row_id", "fitted", residual.alias("residual"),
                         (F.col("fitted") + z * residual).alias("y_star"))


def logistic_newton_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood logistic coefficients with standard errors from the inverse Hessian."""
    res = reg.newton_logistic(classification_rows(spark, folder), "outcome", "features", K).get(())
    if res is None or res["beta"] is None:
        return spark.createDataFrame([(i, None, None, False) for i in range(K + 1)],
                                     "index int, coefficient double, std_error double, converged boolean")
    se = np.sqrt(np.diag(res["inv"]))
    data = [(i, float(res["beta"][i]), float(se[i]), True) for i in range(K + 1)]
    return spark.createDataFrame(data, "index int, coefficient double, std_error double, converged boolean")


def logistic_newton_by_study(spark: SparkSession, folder: str, min_rows: int = 50) -> DataFrame:
    """Logistic coefficients per study with at least ``min_rows`` labelled rows."""
    return reg.newton_logistic_by(classification_rows(spark, folder), "outcome", "features", K, ["study_id"], min_rows=min_rows)


def logistic_score(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of outcome 1 for every design row under the fitted logistic model."""
    res = reg.newton_logistic(classification_rows(spark, folder), "outcome", "features", K).get(())
    beta = None if res is None else res["beta"]
    eta = _score_or_null(beta)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return _rows(spark, folder).select("row_id", p.alias("p"), F.when(p.isNotNull(), (p >= 0.5).cast("int"))
                                       .alias("predicted"))


def logistic_newton_job(spark: SparkSession, folder: str, tol: float = 0.01, max_iter: int = 25) -> DataFrame:
    """Newton steps without intercept, one row per step with the coefficients and step norm."""
    res = reg.newton_logistic(classification_rows(spark, folder), "outcome", "features", K, intercept=False,
                              tol=tol, max_iter=max_iter).get(())
    hist = [] if res is None else res["history"]
    data = [(it, [float(v) for v in b], float(norm)) for it, b, norm in hist]
    return spark.createDataFrame(data, "iteration int, beta array<double>, step_norm double")


def logistic_gd_job(spark: SparkSession, folder: str, steps: int = 10, step: float = 0.1,
                    penalty: float = 1.0) -> DataFrame:
    """Ten full-batch L2-penalised logistic gradient steps: loss and weights per step."""
    _, hist = reg.logistic_gd(classification_rows(spark, folder), "outcome", "features", K, step=step,
                              reg=penalty, max_iter=steps)
    data = [(t, loss, [float(v) for v in w]) for t, loss, w in hist]
    return spark.createDataFrame(data, "iteration int, loss double, weights array<double>")


def logistic_minibatch_gd(spark: SparkSession, folder: str, fraction: float = 0.1, steps: int = 50,
                          step: float = 0.1, penalty: float = 1.0, seed: int = 3) -> DataFrame:
    """L2-penalised logistic gradient steps on keyed random mini-batches of ``fraction`` of the rows."""
    _, hist = reg.logistic_gd(classification_rows(spark, folder), "outcome", "features", K, step=step,
                              reg=penalty, max_iter=steps, fraction=fraction, seed=seed, id_col="row_id")
    data = [(t, loss, [float(v) for v in w]) for t, loss, w in hist]
    return spark.createDataFrame(data, "iteration int, loss double, weights array<double>")


def _documents(spark, folder):
    return read_table(spark, folder, "documents").select("doc_id", "text", "n_chars").dropDuplicates(["doc_id"])


def doc_length_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of log characters on log words (split at single spaces)."""
    docs = _documents(spark, folder).where(F.col("text").isNotNull() & (F.col("n_chars") > 0))
    xy = docs.select(F.log(F.size(F.split("text", " ", -1)).cast("double")).alias("x"),
                     F.log(F.col("n_chars").cast("double")).alias("y"))
    agg = xy.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                 F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return agg.select("n", (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"),
                      r2.alias("r2"))


def doc_quality_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression of labelled quality on log length and the share of ASCII letters."""
    labels = read_table(spark, folder, "labels").where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    docs = _documents(spark, folder).where(F.col("text").isNotNull() & (F.col("n_chars") > 0))
    letters = F.length(F.regexp_replace("text", "[^A-Za-z]", "")) / F.length("text")
    rows = docs.join(labels, "doc_id").select(
        F.col("quality").cast("double").alias("quality"),
        F.array(F.log(F.col("n_chars").cast("double")), letters.cast("double")).alias("features"))
    res = reg.newton_logistic(rows, "quality", "features", 2).get(())
    beta = [None] * 3 if res is None or res["beta"] is None else [float(v) for v in res["beta"]]
    return spark.createDataFrame(list(zip(["intercept", "log_chars", "letter_share"], beta)),
                                 "term string, coefficient double")


DOC_LENGTH_OLS_SQL = """
WITH d AS (
    SELECT ln(len(string_split(text, ' '))) AS x, ln(n_chars) AS y
    FROM (SELECT DISTINCT doc_id, text, n_chars FROM documents) WHERE text IS NOT NULL AND n_chars > 0
)
SELECT count(*) AS n, avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept,
       covar_pop(x, y) / var_pop(x) AS slope,
       covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) AS r2
FROM d
"""
