"""Quality rules on whole texts: a table of thresholds compiled into Spark expressions.

Every measure comes from built-in functions, so the rules run inside Spark's
own engine without a Python worker. A rule bounds one measure, or the ratio
of two; adding a rule means adding a line to the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Frequent function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ["en", "de", "fr", "es"]
STOP_WORDS = ["the", "be", "to", "of", "and", "that", "have", "with", "der", "die", "und", "in", "den", "von", "zu", "das",
              "mit", "les", "des", "et", "le", "la", "de", "un", "est", "en", "que", "el", "los", "las", "con", "por"]


@dataclass(frozen=True)
class Rule:
    """Bounds on ``measure / per`` for texts of at least ``from_words`` words."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = MIN_WORDS

    def broken(self) -> Column:
        value = F.col(self.measure) / F.greatest(F.col(self.per), F.lit(1)) if self.per else F.col(self.measure)
        outside = F.lit(False)
        if self.low is not None:
            outside = outside | (value < self.low)
        if self.high is not None:
            outside = outside | (value > self.high)
        return (F.col("n_words") >= self.from_words) & outside


RULES = (
    Rule("short_words", "word_chars", "n_words", low=3),
    Rule("long_words", "spaced_chars", "n_words", high=10),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("exclamations", "n_exclamations", "n_words", high=0.3),
    Rule("no_stop_words", "n_stop_words", low=2, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)
# Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def only(text: Column, signs: str) -> Column:
    """How many characters of ``text`` are among ``signs``."""
    return F.length(F.regexp_replace(text, f"[^{signs}]+", "")).cast("long")


def repeated_words(repeats: Column) -> Column:
    """Words covered by windows that start at the given ascending positions."""
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    return F.aggregate(repeats, start, lambda sums, at: F.struct(
        at.alias("last"), (sums["total"] + F.least(F.lit(WINDOW), at - sums["last"])).alias("total")), lambda sums: sums["total"])


def settled(rows: DataFrame) -> DataFrame:
    """Have the measures worked out here, once, whatever is later asked of them.

    A filter on a measure would otherwise be moved below the steps that compute
    it and repeat them for every word. Spark moves no filter past a row number.
    """
    measures = F.struct(*[c for c in rows.columns if c != "row"])
    return rows.select("row", F.when(F.monotonically_increasing_id() >= 0, measures).alias("found")).select("row", "found.*")


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The row of each document as ``row``, with the measures of its whole text.

    Null and empty texts measure zero throughout. Windows are compared by
    64-bit hashes of their words. Capitals don't matter to stop words; these are
    unknown (NULL) where ``docs`` has a column ``lang`` with another language than
    :data:`STOP_WORD_LANGUAGES` or none. Memory follows the longest text.
    """
    listed = F.coalesce(F.lower(F.col("lang").cast("string")).isin(STOP_WORD_LANGUAGES), F.lit(False)) if "lang" in docs.columns else F.lit(True)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), listed.alias("listed"))
    words = F.array_remove(F.split("text", SPACES), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("row", "text", "listed", words.alias("words"), lines.alias("lines"), only(F.col("text"), "#*$%&|<>").alias("n_symbols"),
                       only(F.col("text"), "!").alias("n_exclamations"))
    rows = rows.select(
        "row", "n_symbols", "n_exclamations", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "text", "words", "listed",
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    # Only texts with few stop words as they stand are lowered, and only those with long words searched for unspaced scripts.
    stop_words = lambda found: F.size(F.array_intersect(found, F.array(*map(F.lit, STOP_WORDS))))
    few = F.when(stop_words(F.col("words")) < 2, stop_words(F.transform("words", F.lower))).otherwise(F.lit(2))
    rows = rows.withColumns({
        "n_stop_words": F.when(F.col("listed"), few),
        "spaced_chars": F.when(F.col("word_chars") > 10 * F.col("n_words"), F.col("word_chars") - only(F.col("text"), UNSPACED))
                         .otherwise(F.col("word_chars"))}).drop("text", "words", "listed")
    firsts = F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0)))
    rows = rows.withColumn("windows", F.transform(firsts, lambda first, at: F.xxhash64(
        first, *[F.get("hashes", at + k) for k in range(1, WINDOW)])))
    # Only texts that repeat a window need to know where.
    placed = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    equal = lambda one, place: F.coalesce(F.get("placed", place)["window"] == one["window"], F.lit(False))
    repeats = F.filter("placed", lambda one, k: equal(one, k - 1) | equal(one, k + 1))
    repeats = F.sort_array(F.transform(repeats, lambda one: one["at"]))
    return settled(rows.withColumn("n_repeat_words", F.coalesce(repeated_words(repeats), F.lit(0)).cast("long")).drop(
        "hashes", "windows", "placed"))


def judge_texts(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Measure every text and judge it: ``row``, the measures, ``base_failed``, ``broken_rules`` and ``kept``.

    A text fails the base rules if it has fewer than ten words or if more than
    a fifth of its words stand in repeated five-word windows; it is kept if it
    passes those and breaks no rule of the table. Null and empty texts fail.
    """
    measured = measure_texts(docs, text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(rule.broken(), F.lit(rule.name)) for rule in rules])) if rules else F.array()
    judged = measured.withColumns({"base_failed": failed, "broken_rules": broken})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def keep_good_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return judge_texts(docs, text=text).where("kept").select("row.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = judge_texts(read_table(spark, folder, "documents"))
    return judged.select("row.doc_id", *MEASURES, "base_failed", "kept", "broken_rules")
