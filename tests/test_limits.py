"""Edge cases of the estimators: extreme weights, missing groups, whole vocabularies and sampler accuracy."""

import datetime

import numpy as np
from pyspark.sql import Observation

from sparkfit.operators.mixture import gmm_responsibilities
from sparkfit.operators.summary import moments
from sparkfit.plans.design import labeled_rows, labeled_rows_rejections
from sparkfit.plans.samples import distinct_events
from sparkfit.plans.topics import lda_fit


def test_responsibility_at_extreme_weights(spark):
    df = spark.createDataFrame([(0.0,), (5.0,)], "x double")
    for w in (0.0, 1.0):
        assert [r.gamma for r in gmm_responsibilities(df, "x", w, 0.0, 1.0, 4.0, 2.0).collect()] == [w, w]


def test_missing_groups_count_in_the_total_only(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 8.0)], "kind string, x double")
    rows = moments(df, "x", by=["kind"], with_total=True).collect()
    assert sorted((r.kind or "", r.n, r["mean"]) for r in rows) == [("", 3, 4.0), ("a", 2, 2.0)]


def test_topic_corpus_has_every_term_and_document(spark, tmp_path):
    rows = [(k // 3, 1, f"term{k}", 1) for k in range(2400)]
    spark.createDataFrame(rows, "doc_id long, section int, term string, n int").write.parquet(str(tmp_path / "term_tallies.parquet"))
    model = lda_fit(spark, str(tmp_path), max_iter=1)
    assert model.vocabulary == model.terms.count() == 2400 and model.docs.count() == 800


def test_one_event_of_differing_rows_is_chosen_by_order(spark, tmp_path):
    at = datetime.datetime(2026, 1, 5)
    rows = [(1, at, 9, "b", 2.0, None), (1, at, 4, "z", 7.0, None), (2, at, 1, "a", 1.0, None)]
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "events.parquet"))
    for cols in (("event_id", "value"), ("event_id", "event_type", "value"), None):
        assert {r.event_id: r.value for r in distinct_events(spark, str(tmp_path), cols).collect()} == {1: 7.0, 2: 1.0}


def test_rejected_rows_are_counted(spark, sf0001):
    rejected = Observation("rejected")
    kept = labeled_rows(spark, sf0001, rejected).collect()
    wanted = {r["reason"]: r["n"] for r in labeled_rows_rejections(spark, sf0001).collect()}
    assert wanted and {reason: n for reason, n in rejected.get.items() if n} == wanted
    assert len(kept) + sum(wanted.values()) == spark.read.parquet(f"{sf0001}/design_rows.parquet").count()
