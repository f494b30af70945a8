"""Topic modelling of per-document term tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.operators.text import clean_tallies, consecutive_index
from sparkfit.operators.topic_model import TopicModel, fit_topics
from sparkfit.sources.tables import read_table

DEFAULT_TOPICS = 3
DEFAULT_VOCABULARY = 2000


def _tallies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "term_tallies")


def term_counts_by_doc(spark: SparkSession, folder: str) -> DataFrame:
    """Clean per-document term counts summed over sections and spellings."""
    clean = clean_tallies(_tallies(spark, folder))
    return clean.groupBy("doc_id", "term").agg(F.sum("n").cast("bigint").alias("n"))


def term_vocabulary(spark: SparkSession, folder: str, size: int | None = DEFAULT_VOCABULARY) -> DataFrame:
    """The ``size`` terms with the highest totals (then most documents, then term order), or all terms."""
    counts = term_counts_by_doc(spark, folder)
    per_term = counts.groupBy("term").agg(F.sum("n").cast("bigint").alias("total"),
                                          F.countDistinct("doc_id").alias("docs"))
    order = [F.col("total").desc(), F.col("docs").desc(), F.col("term").asc()]
    top = per_term if size is None else per_term.orderBy(*order).limit(int(size))
    ranked = top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return ranked.select("term", "term_index", "total", "docs")


def doc_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive 0-based index of every document in doc_id order."""
    return consecutive_index(_tallies(spark, folder), "doc_id", "row_index")


def lda_fit(spark: SparkSession, folder: str, k: int = DEFAULT_TOPICS, max_iter: int = 20, seed: int = 1) -> TopicModel:
    """Topic model of all clean terms, with document concentration 50/k + 1 and topic concentration 1.1."""
    return fit_topics(term_counts_by_doc(spark, folder), k, max_iter, seed=seed)


def lda_topic_terms(spark: SparkSession, folder: str, k: int = DEFAULT_TOPICS) -> DataFrame:
    """Expected count and probability of every term in every topic."""
    return lda_fit(spark, folder, k).term_chances().select("topic", "term", "weight", "probability")


def lda_fit_tallies(spark: SparkSession, folder: str, k: int = DEFAULT_TOPICS, top: int = 20) -> DataFrame:
    """Fitted topics: each topic's ``top`` most likely terms by falling probability, and the model's log-likelihood."""
    model = lda_fit(spark, folder, k)
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("probability"), "term"))
    best = model.term_chances().withColumn("place", place).where(F.col("place") <= top)
    listed = best.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("place", "term", "probability"))).alias("e"))
    return listed.select("topic", F.col("e.term").alias("terms"), F.col("e.probability").alias("probabilities"),
                         F.lit(model.loglik()).alias("log_likelihood"))


def _with_top_topic(model: TopicModel) -> DataFrame:
    best = F.array_position("proportions", F.array_max("proportions")) - 1
    return model.proportions().select("doc_id", "proportions", best.cast("int").alias("top_topic"))


def lda_doc_topics(spark: SparkSession, folder: str, k: int = DEFAULT_TOPICS) -> DataFrame:
    """Each document's topic proportions and its most likely topic."""
    return _with_top_topic(lda_fit(spark, folder, k))


def lda_report_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three-topic model: vocabulary size and each topic's weight on every term."""
    model = lda_fit(spark, folder, k)
    return model.term_chances().select(F.lit(model.vocabulary).cast("int").alias("vocab_size"), "topic", "term", "weight")


def notice_languages(spark: SparkSession, folder: str, languages: int = 3) -> DataFrame:
    """Tell notices in different languages apart, though nothing records which one a notice uses.

    Words of one language occur together, so each topic of the notices' terms is
    a language. Returns notice_id, ``language`` (0, 1…) and ``share``, how much of
    the notice the model puts down to that language.
    """
    tallies = read_table(spark, folder, "notice_tallies").withColumnRenamed("notice_id", "doc_id")
    counts = clean_tallies(tallies).groupBy("doc_id", "term").agg(F.sum("n").cast("bigint").alias("n"))
    found = _with_top_topic(fit_topics(counts, languages))
    return found.select(F.col("doc_id").alias("notice_id"), F.col("top_topic").alias("language"), F.array_max("proportions").alias("share"))


TERM_COUNTS_BY_DOC_SQL = """
WITH d AS (SELECT DISTINCT doc_id, section, term, n FROM term_tallies),
c AS (SELECT doc_id, lower(regexp_replace(nfc_normalize(term), '^\\s+|\\s+$', '', 'g')) AS term, n FROM d)
SELECT doc_id, term, sum(n)::BIGINT AS n FROM c
WHERE term IS NOT NULL AND length(term) > 0 AND length(term) <= 100 AND n IS NOT NULL AND n > 0
GROUP BY doc_id, term
"""

DOC_ROW_INDEX_SQL = """
SELECT doc_id, (dense_rank() OVER (ORDER BY doc_id) - 1)::BIGINT AS row_index
FROM (SELECT DISTINCT doc_id FROM term_tallies)
"""

TERM_VOCABULARY_SQL = """
WITH c AS (""" + TERM_COUNTS_BY_DOC_SQL + """),
t AS (SELECT term, sum(n)::BIGINT AS total, count(DISTINCT doc_id) AS docs FROM c GROUP BY term)
SELECT term, (row_number() OVER (ORDER BY total DESC, docs DESC, term) - 1)::INTEGER AS term_index, total, docs
FROM t QUALIFY term_index < 2000
"""
