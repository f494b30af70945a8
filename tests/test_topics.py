"""Topics of term counts: one step against plain Python, planted vocabularies and notices in unrecorded languages."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkfit.operators.text import clean_tallies, normalise_terms
from sparkfit.operators.topic_model import fit_topics
from sparkfit.plans.topics import notice_languages


def test_planted_vocabularies(spark):
    # Made-up documents that take nine of ten words from one of two vocabularies.
    rng = random.Random(2)
    counts = defaultdict(int)
    for doc in range(120):
        for _ in range(150):
            side = doc % 2 if rng.random() < 0.9 else 1 - doc % 2
            counts[doc, f"{'ab'[side]}{rng.randrange(40)}"] += 1
    table = spark.createDataFrame([(d, t, n) for (d, t), n in counts.items()], "doc_id long, term string, n long")
    first, model = (fit_topics(table, 2, iterations=i, alpha=1.5) for i in (2, 12))
    assert sum(model.totals) == pytest.approx(sum(counts.values())) and model.loglik() > first.loglik()
    shares = {r.doc_id: r.proportions[0] for r in model.proportions().collect()}
    assert len(shares) == 120 and len({(shares[d] > 0.5) == (d % 2 == 0) for d in shares}) == 1
    assert all(0.75 < max(s, 1 - s) < 0.99 for s in shares.values())
    chances = model.term_chances()
    assert [r.total for r in chances.groupBy("topic").agg(F.sum("probability").alias("total")).collect()] == pytest.approx([1, 1])
    side = chances.groupBy("topic", F.substring("term", 1, 1).alias("side")).agg(F.sum("probability").alias("p")).collect()
    main = [(r.topic, r.side) for r in side if r.p > 0.85]
    assert sorted(t for t, _ in main) == [0, 1] and {s for _, s in main} == {"a", "b"}


def test_one_step_equals_plain_python(spark):
    counts = {(1, "a"): 3, (1, "b"): 1, (2, "b"): 2, (3, "c"): 5, (3, "a"): 1}
    table = spark.createDataFrame([(d, t, n) for (d, t), n in counts.items()], "doc_id long, term string, n long")
    start, model = fit_topics(table, 2, iterations=0, alpha=2.0), fit_topics(table, 2, iterations=1, alpha=2.0)
    terms, docs = ({r[0]: r.weights for r in side.collect()} for side in (start.terms, start.docs))
    want = defaultdict(lambda: [0.0, 0.0])
    for (doc, term), n in counts.items():
        chances = [(terms[term][k] + 0.1) * (docs[doc][k] + 1) / (start.totals[k] + 3 * 0.1) for k in range(2)]
        for k in range(2):
            want[term][k] += n * chances[k] / sum(chances)
    found = {r.term: r.weights for r in model.terms.collect()}
    assert set(found) == set(want) and all(found[t] == pytest.approx(want[t]) for t in want)


def test_no_tallies(spark):
    model = fit_topics(spark.createDataFrame([], "doc_id long, term string, n long"), 3, iterations=1)
    assert model.vocabulary == 0 and model.proportions().count() == 0 and model.loglik() == 0


def test_notices_that_share_words_share_a_language(spark, sf001):
    found = notice_languages(spark, sf001).cache()
    tallies = spark.read.parquet(f"{sf001}/notice_tallies.parquet")
    assert found.count() == tallies.select("notice_id").distinct().count() and found.select("language").distinct().count() == 3
    words = clean_tallies(tallies.withColumnRenamed("notice_id", "doc_id")).join(found, F.col("doc_id") == found["notice_id"])
    assert words.groupBy("term").agg(F.countDistinct("language").alias("languages")).where("languages > 1").count() == 0


def test_terms_are_normalised_alike_with_and_without_python(spark):
    terms = ["Word", "\t a b\x1f ", "", " ", None, "CAFÉ ", " Äpfel", "x\x00Y", "a\n", "İ"]
    import unicodedata
    want = [t if t is None else unicodedata.normalize("NFC", t).strip().lower() for t in terms]
    rows = normalise_terms(spark.createDataFrame(list(enumerate(terms)), "k int, term string"), "term", "out").orderBy("k").collect()
    assert [r.out for r in rows] == want
