from pyspark.sql import functions as F

from sparkfit.operators import mixture
from sparkfit.plans import regimes

from compare import duck, rows_equal


def test_responsibilities_small_case(spark):
    df = spark.createDataFrame([(float(v),) for v in (-1, 0, 1, 4, 6)] + [(None,), (float("nan"),)], "x double")
    out = mixture.gmm_responsibilities(df, "x", 0.5, 5.0, 1.0, 0.0, 1.0).collect()
    got = [round(r["gamma"], 6) if r["gamma"] is not None else None for r in out]
    assert got == [0.0, 0.000004, 0.000553, 0.999447, 1.0, None, None]


def test_one_step_small_case(spark):
    df = spark.createDataFrame([(float(v),) for v in (-1, 0, 1, 4, 6)], "x double")
    r = mixture.gmm_one_step(df, "x", 0.5, 5.0, 1.0, 0.0, 1.0).first()
    assert round(r["weight"], 6) == 0.400001
    assert round(r["mu1"], 6) == 4.999161
    assert round(r["sigma1"], 6) == 1.002093
    assert round(r["mu2"], 6) == 0.000553
    assert round(r["sigma2"], 6) == 0.818188


def test_grouped_fit_equals_separate_fits(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    rows = []
    for g, (a, b) in enumerate([(0.0, 5.0), (10.0, 3.0)]):
        xs = np.concatenate([rng.normal(a, 1, 300), rng.normal(b, 2, 200)])
        rows += [(g, float(x)) for x in xs]
    rows.append((2, 1.0))  # a one-row group is dropped by min_rows
    df = spark.createDataFrame(rows, "g int, x double")
    both = {r["g"]: r for r in mixture.gmm_fit(df, "x", by=["g"], min_rows=10).collect()}
    assert set(both) == {0, 1}
    for g in (0, 1):
        alone = mixture.gmm_fit(df.where(F.col("g") == g), "x").first()
        for c in ("weight", "mu1", "sigma1", "mu2", "sigma2", "iterations"):
            assert abs(both[g][c] - alone[c]) < 1e-9


def test_ten_steps_match_sql(spark, sf001):
    got = regimes.events_value_regimes(spark, sf001).collect()
    want = duck(sf001).sql(regimes.EVENTS_VALUE_REGIMES_SQL).fetchall()
    rows_equal(got, want, ["n", "weight", "mu1", "sigma1", "mu2", "sigma2"])


def test_moments_match_sql(spark, sf001):
    got = regimes.series_moments(spark, sf001).collect()
    want = duck(sf001).sql(regimes.SERIES_MOMENTS_SQL).fetchall()
    rows_equal(got, want, ["series_id", "n", "mean", "var_pop", "var_samp", "sd_pop"])
    got = regimes.events_value_moments(spark, sf001).collect()
    want = duck(sf001).sql(regimes.EVENTS_VALUE_MOMENTS_SQL).fetchall()
    rows_equal(got, want, ["event_type", "n", "mean", "var_pop", "var_samp", "sd_pop"])


def test_quantize_matches_sql(spark, sf001):
    got = regimes.quantized_values(spark, sf001).collect()
    want = duck(sf001).sql(regimes.QUANTIZED_VALUES_SQL).fetchall()
    rows_equal(got, want, ["reading_id", "series_id", "value_q"], digits=9)


def test_quantize_half_away_from_zero(spark):
    from sparkfit.operators.prepare import quantize
    df = spark.createDataFrame([(0.00005,), (-0.00005,), (1.23455,), (float("inf"),), (None,)], "v double")
    got = [r["q"] for r in quantize(df, "v", 4, out="q").collect()]
    assert got[:3] == [0.0001, -0.0001, 1.2346]
    assert got[3] == float("inf") and got[4] is None
