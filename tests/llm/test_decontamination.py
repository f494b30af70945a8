"""Planted benchmark items are found; other documents are left alone."""

import random

import numpy as np

from sparkfit.llm.decontamination import common_words, contaminated, without_benchmark


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for k, y in enumerate(b):
            new.append(row[k] + 1 if x == y else max(row[k + 1], new[k]))
        row = new
    return row[-1]


def test_common_words_is_a_longest_subsequence():
    rng = np.random.default_rng(4)
    for _ in range(300):
        a, b = rng.integers(0, 6, rng.integers(1, 80)), rng.integers(0, 6, rng.integers(0, 90))
        marked = a[common_words(a, b)].tolist()
        rest = iter(b.tolist())
        assert len(marked) == longest(a.tolist(), b.tolist()) and all(x in rest for x in marked)


def test_planted_items_are_found(spark, odd_docs):
    # Made-up items and documents: copies inside long texts, reworded items, and texts of the same words in another order.
    rng = random.Random(8)
    words = [f"word{chr(97 + k % 26)}{k}" for k in range(4000)] + ["the", "of", "and"] * 600
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [text(rng.randint(18, 60)) for _ in range(30)]
    docs, want = [], set()
    for k in range(300):
        body = text(rng.randint(5, 400))
        if k % 5 == 0:
            item = items[k // 5 % 30][:]
            if k % 10 == 0:
                for place in rng.sample(range(len(item) - 12), len(item) // 8):
                    item[place] = "changed"
            at = rng.randint(0, len(body))
            body[at:at] = [w.upper() if k % 3 == 0 else w + "," for w in item]
            want.add((k, k // 5 % 30))
        elif k % 5 == 1:
            body += rng.sample(items[k % 30], len(items[k % 30]))
        docs.append((k, " ".join(body)))
    benchmark = [(k, " ".join(item) + ".") for k, item in enumerate(items)] + [(90, None), (91, ""), (92, "too short")]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    table = spark.createDataFrame(docs + [(r.doc_id and r.doc_id + 900, r.text) for r in odd_docs.collect()], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(table, benchmark).collect()} == want
    clean = without_benchmark(table, benchmark)
    assert clean.count() == table.count() - len({k for k, _ in want}) and clean.columns == table.columns
    assert contaminated(table, benchmark.limit(0)).count() == 0 and contaminated(table.limit(0), benchmark).count() == 0


def test_clean_documents_that_share_an_id_stay(spark):
    item = "which of the seven rivers in the northern valley carries most water during spring floods"
    docs = [(id, text) for id in (None, 4) for text in (f"Question: {item}?", "a clean text", "another clean text")]
    clean = without_benchmark(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == [(k, t) for k in (0, 4) for t in ("a clean text", "another clean text")]


def test_short_items_are_found_word_for_word(spark, odd_docs):
    # Made-up items of a few words, two of them alike, and documents that hold them, nearly hold them or split them.
    items = [(1, "Who built the blue tower?"), (2, "who built the blue tower"), (3, "Name seven northern river towns."), (4, "the blue"), (5, None)]
    docs = [(1, "so: WHO built the blue, tower and who built the blue tower"), (2, "who built the tall blue tower"), (3, "who built the"),
            (4, "blue tower"), (5, "word " * 300000 + "name seven northern river towns"), (6, None), (None, "Name seven northern river towns")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(table.union(odd_docs.select("doc_id", "text")), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.word) for r in found} == {(1, 1, 1), (1, 2, 1), (5, 3, 300000), (None, 3, 0)} and len(found) == 4
    assert {r.doc_id for r in without_benchmark(table, benchmark).collect()} == {2, 3, 4, 6}


def test_answers_of_short_questions(spark):
    docs = spark.createDataFrame([(1, "Largest moon? Ganymede, of course"), (2, "the largest moon is Titan")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Largest moon?", "Ganymede, of course")], "item_id long, text string, answer string")
    assert [(r.doc_id, r.item_id) for r in contaminated(docs, benchmark, answer="answer").collect()] == [(1, 7)]
