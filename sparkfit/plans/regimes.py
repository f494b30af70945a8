"""Low/high regime jobs: two-normal mixtures on readings and event values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfit.functions.columns import is_finite
from sparkfit.operators import mixture
from sparkfit.operators.summary import moments
from sparkfit.plans import samples

DEFAULT_SERIES = 17
REGIME_COLUMNS = ["n", "weight", "mu1", "sigma1", "mu2", "sigma2"]


def _default_params(sample: DataFrame, value: str = "value") -> dict:
    """Start parameters from the sample's moments: means at mean ± sd/2."""
    row = moments(sample, value).first()
    mean = row["mean"] if row["mean"] is not None else 0.0
    sd = row["sd_pop"] if row["sd_pop"] else 1.0
    return {"w": 0.5, "mu1": mean + sd / 2, "sigma1": sd, "mu2": mean - sd / 2, "sigma2": sd}


def mixture_responsibilities(spark: SparkSession, folder: str, series_id: int = DEFAULT_SERIES,
                             params: dict | None = None) -> DataFrame:
    """γ of every reading of one series under given mixture parameters.

    Without ``params`` the start is w = ½, means at the series mean ± sd/2
    and both σ the population sd.
    """
    readings = samples.distinct_readings(spark, folder, series_id, cols=("reading_id", "series_id", "value"))
    if params is None:
        params = _default_params(readings.where(is_finite("value")))
    out = mixture.gmm_responsibilities(readings, "value", params["w"], params["mu1"], params["sigma1"],
                                       params["mu2"], params["sigma2"])
    return out.select("reading_id", "value", "gamma")


def mixture_one_step(spark: SparkSession, folder: str, series_id: int = DEFAULT_SERIES,
                     params: dict | None = None) -> DataFrame:
    """One EM update on one series' valid readings from given parameters."""
    sample = samples.valid_readings(spark, folder, series_id)
    if params is None:
        params = _default_params(sample)
    return mixture.gmm_one_step(sample, "value", params["w"], params["mu1"], params["sigma1"],
                                params["mu2"], params["sigma2"])


def _event_values(spark: SparkSession, folder: str) -> DataFrame:
    return samples.distinct_events(spark, folder, cols=("event_id", "value"))


def events_value_regimes(spark: SparkSession, folder: str, steps: int = 10) -> DataFrame:
    """Low and high regime of event values after exactly ``steps`` EM steps."""
    fit = mixture.gmm_fit(_event_values(spark, folder), "value", tol=None, max_iter=steps)
    return fit.select(*REGIME_COLUMNS)


def events_value_regimes_converged(spark: SparkSession, folder: str, tol: float = 1e-3,
                                   max_iter: int = 500) -> DataFrame:
    """Low and high regime of event values with EM run to convergence."""
    fit = mixture.gmm_fit(_event_values(spark, folder), "value", tol=tol, max_iter=max_iter)
    return fit.select(*REGIME_COLUMNS, "iterations", "converged")


def _mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    ids = samples.mixture_series(spark, folder, "mixture")
    return samples.valid_readings(spark, folder).join(ids, "series_id", "left_semi")


def mixture_fit_by_series(spark: SparkSession, folder: str, tol: float = 1e-3, max_iter: int = 500,
                          min_rows: int = 10) -> DataFrame:
    """Mixture fit of every series declared as a mixture, each on its own."""
    fit = mixture.gmm_fit(_mixture_sample(spark, folder), "value", by=["series_id"], tol=tol,
                          max_iter=max_iter, min_rows=min_rows)
    return fit.select("series_id", *REGIME_COLUMNS, "iterations", "converged")


def mixture_regime_labels(spark: SparkSession, folder: str, tol: float = 1e-3, max_iter: int = 500,
                          min_rows: int = 10) -> DataFrame:
    """High/low label of every valid reading of the mixture series."""
    sample = _mixture_sample(spark, folder)
    fit = mixture.gmm_fit(sample, "value", by=["series_id"], tol=tol, max_iter=max_iter, min_rows=min_rows)
    labels = mixture.label_regimes(sample, "value", fit, ["series_id"])
    return labels.select("reading_id", "series_id", "gamma_high", "regime")


def quantized_values(spark: SparkSession, folder: str, digits: int = 4) -> DataFrame:
    """Every reading's value rounded half away from zero on its decimal value."""
    from sparkfit.operators.prepare import quantize
    readings = samples.distinct_readings(spark, folder, cols=("reading_id", "series_id", "value"))
    return quantize(readings, "value", digits, out="value_q").select("reading_id", "series_id", "value_q")


def mixture_em_job(spark: SparkSession, folder: str, series_id: int = DEFAULT_SERIES, digits: int = 4,
                   tol: float = 1e-3, max_iter: int = 500) -> DataFrame:
    """Mixture EM of one series after rounding its values to ``digits`` decimals."""
    from sparkfit.operators.prepare import quantize
    sample = quantize(samples.valid_readings(spark, folder, series_id), "value", digits, out="value")
    fit = mixture.gmm_fit(sample, "value", tol=tol, max_iter=max_iter)
    return fit.select("n", "n1", "weight", "mu1", "sigma1", "mu2", "sigma2", "iterations", "converged")


def series_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and variances of every series' valid readings."""
    return moments(samples.valid_readings(spark, folder), "value", by=["series_id"])


def events_value_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Moments of event values per event type and over all events (NULL type)."""
    events = samples.distinct_events(spark, folder, cols=("event_id", "event_type", "value"))
    return moments(events, "value", by=["event_type"], with_total=True).select(
        "event_type", "n", "mean", "var_pop", "var_samp", "sd_pop")


# DuckDB statement of the ten-step event-value mixture, used as an
# independent check: a recursive CTE carries the parameters step by step.
EVENTS_VALUE_REGIMES_SQL = """
WITH RECURSIVE sample AS (
    SELECT value AS x FROM (SELECT DISTINCT event_id, value FROM events) WHERE isfinite(value)
), init AS (
    SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS sd FROM sample
), steps(k, w, mu1, s1, mu2, s2) AS (
    SELECT 0, CAST(0.5 AS DOUBLE), m, sd, m - 1, sd FROM init
    UNION ALL
    SELECT k + 1, s0 / n, mu1 + a1 / s0, greatest(sqrt(greatest(b1 / s0 - (a1 / s0) ** 2, 0)), fl),
           mu2 + a2 / t0, greatest(sqrt(greatest(b2 / t0 - (a2 / t0) ** 2, 0)), fl)
    FROM (
        SELECT k, mu1, mu2, any_value(n) AS n, any_value(sd) * 1e-6 AS fl,
               sum(g) AS s0, sum(g * (x - mu1)) AS a1, sum(g * (x - mu1) ** 2) AS b1,
               sum(1 - g) AS t0, sum((1 - g) * (x - mu2)) AS a2, sum((1 - g) * (x - mu2) ** 2) AS b2
        FROM (
            SELECT st.k, st.mu1, st.mu2, i.n, i.sd, s.x,
                   1 / (1 + exp(least(ln((1 - st.w) * st.s1 / (st.w * st.s2))
                                      + 0.5 * ((s.x - st.mu1) / st.s1) ** 2
                                      - 0.5 * ((s.x - st.mu2) / st.s2) ** 2, 700))) AS g
            FROM steps st, init i, sample s
            WHERE st.k < 10
        ) r
        GROUP BY k, mu1, mu2
    ) agg
)
SELECT i.n,
       CASE WHEN mu1 >= mu2 THEN w ELSE 1 - w END AS weight,
       CASE WHEN mu1 >= mu2 THEN mu1 ELSE mu2 END AS mu1,
       CASE WHEN mu1 >= mu2 THEN s1 ELSE s2 END AS sigma1,
       CASE WHEN mu1 >= mu2 THEN mu2 ELSE mu1 END AS mu2,
       CASE WHEN mu1 >= mu2 THEN s2 ELSE s1 END AS sigma2
FROM steps, init i WHERE k = 10
"""

SERIES_MOMENTS_SQL = """
SELECT series_id, count(*) AS n, avg(value) AS mean, var_pop(value) AS var_pop,
       var_samp(value) AS var_samp, stddev_pop(value) AS sd_pop
FROM (SELECT DISTINCT reading_id, series_id, value FROM readings WHERE isfinite(value))
GROUP BY series_id
"""

EVENTS_VALUE_MOMENTS_SQL = """
SELECT event_type, count(*) AS n, avg(value) AS mean, var_pop(value) AS var_pop,
       var_samp(value) AS var_samp, stddev_pop(value) AS sd_pop
FROM (SELECT DISTINCT event_id, event_type, value FROM events WHERE isfinite(value))
GROUP BY ROLLUP (event_type)
HAVING event_type IS NOT NULL OR GROUPING(event_type) = 1
"""

QUANTIZED_VALUES_SQL = """
SELECT reading_id, series_id,
       CASE WHEN isfinite(value) THEN round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE
            ELSE value END AS value_q
FROM (SELECT DISTINCT reading_id, series_id, value FROM readings)
"""
