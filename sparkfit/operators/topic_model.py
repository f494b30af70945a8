"""Topics of documents from their term counts, by expectation-maximisation on Spark tables.

Every (document, term) pair spreads its count over the topics, in proportion to

    (Nwk + eta − 1) · (Ndk + alpha − 1) / (Nk + V·(eta − 1)),

where Nwk, Ndk and Nk are the counts that topic k got from the term, the document
and all pairs in the step before, and V is the number of terms (Asuncion et al.,
"On smoothing and inference for topic models", 2009). A step joins both counts to
the pairs and adds the new ones up again. Terms and documents stay in tables
throughout, so neither a vocabulary nor a topic has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.functions.keyed_random import keyed_uniform
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table


@dataclass
class TopicModel:
    """Expected counts by topic, in the array ``weights``, of every term and of every document."""

    counts: DataFrame
    sums: DataFrame
    totals: list[float]
    vocabulary: int
    alpha: float
    eta: float

    @property
    def terms(self) -> DataFrame:
        return self.sums.where("is_term").select("term", "weights")

    @property
    def docs(self) -> DataFrame:
        return self.sums.where("not is_term").select("doc_id", "weights")

    def term_chances(self) -> DataFrame:
        """(term, topic, weight, probability) for every term and topic; a topic's probabilities add up to one."""
        rows = self.terms.select("term", F.posexplode("weights").alias("topic", "weight"))
        total = F.get(F.array(*map(F.lit, self.totals)), F.col("topic"))
        smooth = F.lit(self.eta - 1)
        return rows.withColumn("probability", (F.col("weight") + smooth) / (total + smooth * self.vocabulary))

    def proportions(self) -> DataFrame:
        """(doc_id, proportions): each document's share of every topic."""
        raised = F.transform("weights", lambda w: w + F.lit(self.alpha - 1))
        total = F.aggregate(raised, F.lit(0.0), lambda a, b: a + b)
        return self.docs.select("doc_id", F.transform(raised, lambda w: w / total).alias("proportions"))

    def joined(self) -> DataFrame:
        """The pairs with the chance of their term in their document by way of each topic, ``c0``, ``c1``…, but for the document's length."""
        terms, docs = self.terms.withColumnRenamed("weights", "of_term"), self.docs.withColumnRenamed("weights", "of_doc")
        smooth = self.eta - 1
        chances = [(F.col("of_term")[k] + smooth) * (F.col("of_doc")[k] + (self.alpha - 1)) / F.lit(total + smooth * self.vocabulary)
                   for k, total in enumerate(self.totals)]
        return self.counts.join(docs, "doc_id").join(terms, "term").select("doc_id", "term", "n", *[c.alias(f"c{k}") for k, c in enumerate(chances)])

    def loglik(self) -> float:
        """Log-likelihood of the counts, given the documents' proportions and the topics' terms."""
        lengths = self.docs.select("doc_id", F.aggregate("weights", F.lit(self.alpha - 1) * len(self.totals), lambda a, w: a + w).alias("length"))
        chance = sum((F.col(f"c{k}") for k in range(1, len(self.totals))), F.col("c0")) / F.col("length")
        return self.joined().join(lengths, "doc_id").agg(F.coalesce(F.sum(F.col("n") * F.log(chance)), F.lit(0.0))).first()[0]


def _added_up(pairs: DataFrame, shares: Sequence[Column]) -> tuple[DataFrame, list[float]]:
    """Counts of every topic by term and by document, stored, and in total."""
    names = [f"w{k}" for k in range(len(shares))]
    sides = F.array(F.struct(F.lit(True).alias("is_term"), F.lit(None).cast(pairs.schema["doc_id"].dataType).alias("doc_id"), "term"),
                    F.struct(F.lit(False).alias("is_term"), "doc_id", F.lit(None).cast("string").alias("term")))
    rows = pairs.select(F.explode(sides).alias("side"), *[(F.col("n") * s).alias(name) for s, name in zip(shares, names)])
    sums = rows.groupBy("side").agg(*[F.sum(name).alias(name) for name in names])
    stored = write_table(sums.select("side.*", F.array(*names).alias("weights")), work_path(pairs.sparkSession, "topic_model"))
    totals = stored.where("is_term").agg(*[F.coalesce(F.sum(F.col("weights")[k]), F.lit(0.0)) for k in range(len(names))]).first()
    return stored, list(totals)


def fit_topics(counts: DataFrame, k: int, iterations: int = 20, alpha: float | None = None, eta: float = 1.1, seed: int = 1) -> TopicModel:
    """Fit ``k`` topics to (doc_id, term, n) rows, one per document and term, with positive counts.

    ``alpha`` (50/k + 1 unless given) smooths the topics of documents, ``eta``
    their terms; both must be above 1. At first every document leans to a topic
    drawn by its id. Without rows the model has no terms and no documents.
    """
    alpha = 50.0 / k + 1 if alpha is None else alpha
    counts = write_table(counts.select("doc_id", "term", "n"), work_path(counts.sparkSession, "topic_model"))
    lean = F.floor(keyed_uniform(seed, 0, F.col("doc_id")) * k)
    sums, totals = _added_up(counts, [F.when(lean == t, 0.5).otherwise(0.0) + 0.5 / k for t in range(k)])
    model = TopicModel(counts, sums, totals, sums.where("is_term").count(), alpha, eta)
    for _ in range(iterations):
        joined = model.joined()
        total = sum((F.col(f"c{t}") for t in range(1, k)), F.col("c0"))
        model.sums, model.totals = _added_up(joined, [F.col(f"c{t}") / total for t in range(k)])
    return model
