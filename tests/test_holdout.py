"""Models judged on later rows, and the fits behind them."""

import datetime

import numpy as np
import pytest

from sparkfit.operators import lasso
from sparkfit.plans import design, holdout


def design_rows(spark, folder):
    pdf = design.classification_rows(spark, folder).select("recorded_at", "outcome", "features").toPandas()
    late = (pdf["recorded_at"] >= "2026-06-01").to_numpy()
    return np.column_stack([np.ones(len(pdf)), np.stack(pdf["features"])]), pdf["outcome"].to_numpy(float), late


def test_logistic_holdout(spark, sf001, tmp_path):
    rows = holdout.logistic_holdout_job(spark, sf001, table_path=str(tmp_path / "best")).collect()
    x, y, late = design_rows(spark, sf001)
    best = next(r for r in rows if r.best)
    beta = np.array([r.coefficient for r in spark.read.parquet(str(tmp_path / "best")).orderBy("index").collect()])
    p = 1 / (1 + np.exp(-x @ beta))
    slope = (p - y)[~late] @ x[~late] / (~late).sum() + best.reg * np.r_[0, beta[1:]]
    assert np.abs(slope).max() < 1e-8
    assert best.log_loss == pytest.approx(-np.log(np.where(y == 1, p, 1 - p))[late].mean())
    assert best.log_loss == min(r.log_loss for r in rows) and sum(r.best for r in rows) == 1
    assert (best.n_train, best.n_test) == ((~late).sum(), late.sum())
    ones, zeros = p[late & (y == 1)], p[late & (y == 0)]
    assert best.auc == pytest.approx((ones[:, None] > zeros).mean())


def test_holdout_without_later_or_earlier_rows(spark, sf0001):
    for year in (2020, 2030):
        cutoff = datetime.datetime(year, 1, 1, tzinfo=datetime.timezone.utc)
        rows = holdout.logistic_holdout_job(spark, sf0001, cutoff).collect()
        assert len(rows) == 3 and all((r.log_loss, r.auc, r.best) == (None, None, None) for r in rows)
        sparse = holdout.sparse_linear_job(spark, sf0001, cutoff).collect()
        assert len(sparse) == (0 if year == 2020 else 5 * 301) and all(r.test_mse is None and r.best is None for r in sparse)


def test_sparse_model_meets_the_conditions_of_the_minimum():
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(3, 2, (500, 8)), np.full(500, 4.0)])
    x[:, 1] = x[:, 0] + rng.normal(0, 0.1, 500)
    y = 2 * x[:, 0] - x[:, 3] + rng.normal(0, 1, 500)
    z = np.column_stack([np.ones(500), x, y])
    moments = lasso.Moments(z.T @ z)
    model = lasso.fit(moments, 0.1)
    left = y - model[0] - x @ model[1:]
    assert abs(left.mean()) < 1e-8 and model[-1] == 0 and moments.squared_error(model) == pytest.approx((left ** 2).mean())
    pull = (left[:, None] * (x - x.mean(axis=0)))[:, :8].mean(axis=0) / x[:, :8].std(axis=0)
    used = model[1:-1] != 0
    assert used.sum() < 8 and np.allclose(pull[used], 0.1 * np.sign(model[1:-1][used]), atol=1e-4) and np.all(np.abs(pull) <= 0.1 + 1e-4)


def test_sparse_job_finds_terms_and_the_best_penalty(spark, sf001):
    rows = holdout.sparse_linear_job(spark, sf001).collect()
    assert len(rows) == 5 * 301 and len({(r.reg, r.i, r.j) for r in rows}) == len(rows)
    errors = {r.reg: r.test_mse for r in rows}
    assert {r.reg for r in rows if r.best} == {min(errors, key=lambda reg: (errors[reg], -reg))}
    assert sum(r.coefficient != 0 for r in rows if r.reg == 0.2) < sum(r.coefficient != 0 for r in rows if r.reg == 0.01)


def test_studies_are_fitted_on_their_own(spark, sf001):
    rows = design.logistic_newton_by_study(spark, sf001, min_rows=60).collect()
    rows_7 = [r for r in rows if r.study_id == 7]
    assert len(rows_7) == 25 and rows_7[0].n >= 60
    pdf = design.classification_rows(spark, sf001).where("study_id = 7").select("outcome", "features").toPandas()
    x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["features"])])
    beta = np.array([r.coefficient for r in sorted(rows_7, key=lambda r: r["index"])])
    assert np.abs((pdf["outcome"].to_numpy() - 1 / (1 + np.exp(-x @ beta))) @ x).max() < 1e-6


def test_bootstrap_errors_meet_their_bounds(spark, sf001):
    rows = sorted(design.bootstrap_coef_errors(spark, sf001).collect(), key=lambda r: r["index"])
    pdf = design.regression_rows(spark, sf001).select("y", "features").toPandas()
    x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["features"])])
    y = pdf["y"].to_numpy()
    beta, inverse = np.linalg.lstsq(x, y)[0], np.linalg.inv(x.T @ x)
    robust = np.sqrt(np.diag(inverse @ (x.T * (y - x @ beta) ** 2) @ x @ inverse))
    assert [r.coefficient for r in rows] == pytest.approx(beta)
    assert all(abs(r.boot_se / e - 1) <= 0.25 and abs(r.boot_mean - r.coefficient) <= 4 * r.boot_se / 200 ** 0.5 for r, e in zip(rows, robust))
