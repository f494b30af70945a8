"""Quality rules against plain Python, and the learnt scores on held-out texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sparkfit.llm.quality_model import describe_texts, fit_quality, score_quality
from sparkfit.llm.quality_rules import STOP_WORDS, Rule, judge_texts, keep_good_texts
from sparkfit.llm.toxicity import fit_severity, score_severity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark, odd_docs):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a ", "b ", "cé ", "\n", "| ", "a b ", "\t", "#", "d e f g h "]) for _ in range(rng.randint(0, 60)))
             for _ in range(400)]
    texts += [r.text for r in odd_docs.collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "words int, text string")
    rows = judge_texts(docs).select("row.words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = measures(texts[row[0]])
        assert tuple(row[1:6]) == want, texts[row[0]]
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_rules_are_read_from_the_table(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "id int, text string")
    assert judge_texts(docs, []).first().kept
    assert judge_texts(docs, [Rule("few", "n_words", low=12)]).first().broken_rules == ["few"]
    assert keep_good_texts(docs).columns == ["id", "text"]


def invented_texts(spark, count=600):
    """Made-up labelled texts: ordinary, full of signs, repetitive; some of the ordinary ones abusive."""
    rng = random.Random(11)
    words = ["".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randint(2, 9))) for _ in range(800)] + STOP_WORDS
    rows = []
    for k in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(30, 200))]
        good, toxic = int(k % 4 != 0), int(k % 5 == 1)
        if toxic:
            for _ in range(rng.randint(1, 8)):
                text[rng.randrange(len(text))] = rng.choice(["grobnik", "Grobnikle", "zurfle,", "ZURFLE"])
        if not good:
            text = [w + "%%" for w in text] if k % 8 else [text[0]] * len(text)
        rows.append((k, " ".join(text) + ".", good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_clean_texts_of_other_languages_and_in_capitals_are_kept(spark):
    english = "The river was quiet in the morning and the boats lay by the old bridge while people walked to the market. " * 3
    russian = "Утром река была тихой, лодки стояли у старого моста, а люди шли на рынок за хлебом. Потом начался дождь. " * 4
    chinese = " ".join(f"早上河水很安静，小船停在旧桥旁边，人们走向第{k}个市场买面包。" for k in "一二三四五六七八九十百千")
    english, russian = (" ".join(f"{w}{k}" if k % 3 else w for k, w in enumerate(t.split())) for t in (english, russian))
    rows = [("en", english), ("en", english.upper()), ("ru", russian), ("zh", chinese), ("en", russian), ("en", "x" * 12 + (" " + "y" * 12) * 20)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id int, lang string, text string")
    assert sorted(r["id"] for r in keep_good_texts(docs).collect()) == [0, 1, 2, 3]


def test_quality_scores_of_held_out_texts(spark, odd_docs):
    docs = invented_texts(spark)
    described = describe_texts(docs).join(docs.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")), "id")
    model = fit_quality(described.where("id < 400"))
    scored = score_quality(described.where("id >= 400"), model).collect()
    assert sum((r.score >= 0.7) == (r.label == 1) for r in scored) >= 0.97 * len(scored)
    odd = score_quality(describe_texts(odd_docs), model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert fit_quality(described.where("label = 1")) is None
    assert {r.score for r in score_quality(described.limit(3), None).collect()} == {0.5}


def test_severity_of_held_out_texts(spark, odd_docs):
    docs = invented_texts(spark)
    model = fit_severity(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    scored = score_severity(docs.where("doc_id >= 400"), model).select("row.toxic", "row.text", "severity", F.col("toxic").alias("found")).collect()
    assert sum(r.found == (r[0] == 1) for r in scored) >= 0.97 * len(scored)
    bad = [(len(re.findall("grobnik|zurfle", r.text.lower())), r.severity) for r in scored if r[0] == 1]
    few, many = ([s for n, s in bad if keep(n)] for keep in (lambda n: n <= 2, lambda n: n >= 6))
    assert sum(few) / len(few) < sum(many) / len(many)
    assert score_severity(odd_docs, model).where("toxic").count() == 0
    assert score_severity(odd_docs.limit(0), model).count() == 0
    unlabelled = fit_severity(docs, docs.where("toxic = 0").select("doc_id", "toxic"))
    assert score_severity(docs, unlabelled).where("toxic").count() == 0
