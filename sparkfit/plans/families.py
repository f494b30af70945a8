"""Models of series without their glitches: two regimes, and which family fits best.

A few glitches a thousand times too large would take a regime or the tails of a
model for themselves. So a Student-t fit, which they barely move, first tells
which readings a series' values can hold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.operators import mixture, student_t
from sparkfit.plans import samples
from sparkfit.plans.tails import t_fit_by_series
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table
from sparkfit.sources.tables import read_table

MIN_ROWS = 10
SERIES = ["series_id"]

# Free parameters of each model, for the comparison.
PARAMETERS = {"normal": 2, "student_t": 3, "mixture": 5}


def screened_readings(spark: SparkSession, folder: str, fits: DataFrame, cut: float) -> DataFrame:
    """Valid readings of the series in ``fits``, stored with whether the series' Student-t fit gives them a weight of at least ``cut``."""
    known = fits.where("mu is not null and sigma is not null and nu is not null").select("series_id", "mu", "sigma", "nu")
    rows = samples.valid_readings(spark, folder, series=known).join(known, "series_id")
    weight = (F.col("nu") + 1) / (F.col("nu") + student_t.sq_dist(F.col("value"), F.col("mu"), F.col("sigma")))
    return write_table(rows.select("reading_id", "series_id", "value", (weight >= cut).alias("kept")), work_path(spark, "screened_readings"))


def _regimes(kept: DataFrame, fits: DataFrame) -> DataFrame:
    """Two-regime fits that start one sd to either side of each series' Student-t centre, with their history."""
    start = fits.select("series_id", F.lit(0.5).alias("weight"), (F.col("mu") + F.col("sigma")).alias("mu1"), F.col("sigma").alias("sigma1"),
                        (F.col("mu") - F.col("sigma")).alias("mu2"), F.col("sigma").alias("sigma2"))
    return mixture.gmm_fit(kept, "value", by=SERIES, min_rows=MIN_ROWS, init=start, history=True)


def _history(fits: DataFrame) -> DataFrame:
    return fits.select("series_id", F.explode("history").alias("step")).select("series_id", "step.*")


def screened_regimes_job(spark: SparkSession, folder: str, cut: float = 0.001, dropped_path: str | None = None,
                         history_path: str | None = None) -> DataFrame:
    """High and low regime of every mixture series, fitted without its glitches.

    The readings left out are written as the table ``dropped_path``
    (reading_id, series_id, value), the parameters and log-likelihood after every
    step as ``history_path``. Series with fewer than ten readings left, or only
    equal ones, have no fit.
    """
    fits = t_fit_by_series(spark, folder, series=samples.mixture_series(spark, folder, "mixture"))
    sample = screened_readings(spark, folder, fits, cut)
    write_table(sample.where(~F.col("kept")).drop("kept"), dropped_path or work_path(spark, "dropped_readings"))
    found = _regimes(sample.where("kept"), fits)
    write_table(_history(found), history_path or work_path(spark, "regime_history"))
    value = F.when(F.col("kept"), F.col("value"))
    counts = sample.groupBy("series_id").agg(F.count(value).alias("n"), F.count(F.when(~F.col("kept"), 1)).alias("dropped"),
                                             (F.min(value) < F.max(value)).alias("varies"))
    columns = [*mixture.PARAMS, "loglik", "iterations", "converged"]
    return counts.join(found.select("series_id", *columns), "series_id", "left").select(
        "series_id", "n", "dropped", *[F.when(F.col("varies"), F.col(c)).alias(c) for c in columns])


def series_family_job(spark: SparkSession, folder: str, cut: float = 0.001, history_path: str | None = None) -> DataFrame:
    """Which model describes each series best, and whether its owner declares that one.

    Normal, two-regime mixture and Student-t are fitted to the readings without
    glitches and compared by BIC, which charges for parameters. The steps of the two
    iterative fits are written as the table ``history_path``: series_id, model,
    iteration, loglik and the parameters of either model.
    """
    fits = t_fit_by_series(spark, folder)
    kept = screened_readings(spark, folder, fits, cut).where("kept")
    spread = F.var_pop("value")
    normal = (kept.groupBy("series_id").agg(F.count("value").alias("n"), spread.alias("var"), F.min("value").alias("low"), F.max("value").alias("high"))
              .where((F.col("n") >= MIN_ROWS) & (F.col("low") < F.col("high")))
              .select("series_id", "n", (-0.5 * F.col("n") * (F.log(2 * math.pi * F.col("var")) + 1)).alias("loglik")))
    regimes = _regimes(kept, fits)
    tails = student_t.t_fit(kept, "value", by=SERIES, min_rows=MIN_ROWS, history=True).params
    steps = [_history(found).withColumn("model", F.lit(model)) for model, found in (("mixture", regimes), ("student_t", tails))]
    write_table(steps[0].unionByName(steps[1], allowMissingColumns=True), history_path or work_path(spark, "family_history"))

    logliks = (normal.join(regimes.select("series_id", F.col("loglik").alias("mixture")), "series_id", "left")
               .join(tails.select("series_id", F.col("loglik").alias("student_t")), "series_id", "left").withColumnRenamed("loglik", "normal"))
    models = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(p).alias("p"), F.col(m).alias("loglik")) for m, p in PARAMETERS.items()]))
    rows = logliks.select("series_id", "n", models.alias("e")).select("series_id", "n", "e.*")
    rows = rows.withColumn("bic", F.col("p") * F.log("n") - 2 * F.col("loglik"))
    place = F.row_number().over(Window.partitionBy("series_id").orderBy(F.col("bic").asc_nulls_last(), "p"))
    families = read_table(spark, folder, "series").select("series_id", "family")
    return rows.withColumn("best", place == 1).join(families, "series_id", "left").select(
        "series_id", "model", "n", "loglik", "bic", "best", (F.col("family") == F.col("model")).alias("declared"))
