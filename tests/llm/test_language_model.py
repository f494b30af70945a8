"""Counts and base scores against plain Python; the model must add up to one and predict held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sparkfit.llm import language_model
from sparkfit.llm.language_model import count_pairs, fit_model, frequent_words, pair_hashes, score_pairs, score_texts
from sparkfit.sources.sinks import WorkTables


def tokens(text):
    fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", fold), None]


def test_scores_equal_plain_counts_and_beat_them(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD", 50)
    monkeypatch.setattr(language_model, "HEAD_WORDS", 20)
    rng = random.Random(6)
    words = [f"w{k}" for k in range(2000)]
    odds = [1 / (k + 1) for k in range(2000)]
    # Made-up texts in which only "So" starts a sentence.
    texts = [" ".join("So " + " ".join(rng.choices(words, odds, k=7)) + "." for _ in range(rng.randint(1, 12))) for _ in range(300)]
    texts += [r.text for r in odd_docs.collect()]
    docs = spark.createDataFrame([(k, t, k % 4 > 0) for k, t in enumerate(texts)], "doc_id int, text string, base boolean")
    counts = Counter(t for k, text in enumerate(texts) if k % 4 for t in tokens(text))
    total, known = sum(counts.values()), len(counts)
    rows = score_texts(docs, F.col("base")).collect()
    assert len(rows) == len(texts)
    held = []
    for row in rows:
        found = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(t in counts for t in found), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / (total + known + 1)) for t in found), rel_tol=1e-9)
        assert row.score <= 0
        if row.doc_id % 4 == 0 and row.doc_id < 300:
            held.append((row.score, row.base_score))
    assert sum(s for s, _ in held) > sum(b for _, b in held)
    assert score_texts(docs.limit(0), F.col("base")).count() == 0
    assert {r.n_known for r in score_texts(docs.limit(5), F.lit(False)).collect()} == {0}


def test_chances_of_all_words_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 3)
    docs = spark.createDataFrame([("a b, a c. b a a a b a b", True), ("a d. e, f a b", True), (None, True), ("a g", False)], "text string, training boolean")
    counted = count_pairs(docs, 0).union(count_pairs(docs, 1)).cache()
    model = fit_model(counted, WorkTables(spark, "test"), sweeps=2)
    keys = [r["key"] for r in model.words.collect()] + [13]
    counts = {(r["previous"], r["word"]): r["n"] for r in counted.collect()}
    every = [(p, w, counts.get((p, w), 0)) for p in keys for w in keys]
    parts = score_pairs(spark.createDataFrame(every, "previous long, word long, n long"), model, frequent_words(model))
    scores = {r["pair"]: r["score"] for part in parts for r in part.collect()}
    assert len(scores) == len(every)
    previous, words, _ = np.array(every).T.copy().view(np.uint64)
    sums = np.add.reduceat([10 ** scores[k] for k in pair_hashes(previous, words).view(np.int64).tolist()], np.arange(0, len(every), len(keys)))
    assert len(keys) > 6 and np.allclose(sums, 1, atol=1e-5)


def test_the_preceding_word_counts(spark):
    # Made-up texts in which every word tells the next one, though all are equally frequent.
    rng = random.Random(3)
    texts = [" ".join(f"w{(start + k) % 40}" for k in range(30)) for start in (rng.randrange(40) for _ in range(200))]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    held = [r for r in score_texts(docs, F.col("doc_id") >= 50).collect() if r.doc_id < 50]
    assert sum(r.score for r in held) > 0.3 * sum(r.base_score for r in held)


def test_invented_words_score_worse_than_held_out_text(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) > 200").select("doc_id", "text", (F.col("doc_id") % 5 > 0).alias("base"))
    # A made-up text of words that occur nowhere.
    invented = spark.createDataFrame([(-1, " ".join(f"qx{k}zv" for k in range(200)), False)], docs.schema)
    rows = score_texts(docs.union(invented), F.col("base")).collect()
    per_token = {r.doc_id: r.score / r.n_tokens for r in rows}
    assert per_token[-1] < min(v for k, v in per_token.items() if k >= 0)


def test_pairs_move_between_tasks_packed(spark):
    docs = spark.createDataFrame([("a b, a c. b a a a b a b", True), ("a g", False)], "text string, training boolean")
    counted = count_pairs(docs, 0).union(count_pairs(docs, 1))
    model = fit_model(counted, WorkTables(spark, "test"), sweeps=1)
    for table in (counted, *score_pairs(counted, model, frequent_words(model))):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(bucket" in plan and plan.count("hashpartitioning(") == plan.count("hashpartitioning(bucket")
