"""Series without their glitches: regimes and best families."""

import numpy as np
import pytest
from sparkfit.plans import families


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up series of each family, some with glitches."""
    path, rng = tmp_path_factory.mktemp("series"), np.random.default_rng(9)
    series = {1: np.r_[rng.normal(10, 1, 150), rng.normal(20, 2, 150), 9000.0], 2: rng.standard_t(2.5, 600) * 3, 3: rng.normal(5, 2, 300),
              4: np.full(20, 7.0), 5: np.arange(5.0)}
    rows = [(1000 * k + i, k, None, None, round(float(v), 3), None) for k, values in series.items() for i, v in enumerate(values)]
    from sparkfit.sources.tables import READINGS, SERIES
    spark.createDataFrame(rows + rows[:50], READINGS).write.parquet(str(path / "readings.parquet"))
    family = {1: "mixture", 2: "student_t", 4: "mixture", 5: "mixture"}
    spark.createDataFrame([(k, 1, "", f, "", 0.1, None, None) for k, f in family.items()], SERIES).write.parquet(str(path / "series.parquet"))
    return str(path)


def test_regimes_without_glitches(spark, folder, tmp_path):
    rows = families.screened_regimes_job(spark, folder, dropped_path=str(tmp_path / "dropped"), history_path=str(tmp_path / "history")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.series_id, r.n, r.dropped) == (1, 300, 1) and r.converged
    assert [r.mu1, r.mu2, r.weight] == pytest.approx([20, 10, 0.5], abs=0.5)
    assert [x["value"] for x in spark.read.parquet(str(tmp_path / "dropped")).collect()] == [9000.0]
    kept = np.array([x["value"] for x in spark.read.parquet(f"{folder}/readings.parquet").where("series_id = 1 and value < 100").dropDuplicates(["reading_id"]).collect()])
    density = sum(w / s * np.exp(-0.5 * ((kept - m) / s) ** 2) for w, m, s in ((r.weight, r.mu1, r.sigma1), (1 - r.weight, r.mu2, r.sigma2)))
    assert r.loglik == pytest.approx(np.log(density / np.sqrt(2 * np.pi)).sum())
    history = spark.read.parquet(str(tmp_path / "history")).orderBy("iteration").collect()
    assert [h.iteration for h in history] == list(range(1, r.iterations + 1))
    assert history[-1].loglik == pytest.approx(r.loglik) and all(a.loglik <= b.loglik + 1e-9 for a, b in zip(history, history[1:]))


def test_best_family(spark, folder, tmp_path):
    rows = families.series_family_job(spark, folder, history_path=str(tmp_path / "history")).collect()
    best = {r.series_id: r.model for r in rows if r.best}
    assert best == {1: "mixture", 2: "student_t", 3: "normal"} and len(rows) == 9
    assert {(r.series_id, r.declared) for r in rows if r.best} == {(1, True), (2, True), (3, None)}
    history = spark.read.parquet(str(tmp_path / "history"))
    assert {tuple(r) for r in history.select("series_id", "model").distinct().collect()} == {(s, m) for s in (1, 2, 3) for m in ("mixture", "student_t")}
    last = history.where("model = 'student_t' and series_id = 2").orderBy("iteration", ascending=False).first()
    assert last.loglik == pytest.approx(next(r.loglik for r in rows if r.series_id == 2 and r.model == "student_t"))
