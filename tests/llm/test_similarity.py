"""The similarity join against comparing all pairs."""

import random

import numpy as np

from sparkfit.llm import similarity_join
from sparkfit.llm.components import connected_components
from sparkfit.llm.similarity_join import keep_one_of_each, near_duplicates


def runs(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows):
    sets = [runs(text) for _, text in rows]
    near = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    linked = [[j for j in range(len(rows)) if j != i and near(sets[i], sets[j])] for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - seen
            seen |= new
            todo += new
        ids = [rows[k][0] for k in seen if rows[k][0] is not None]
        out.append((rows[i][0], min(ids, default=None), len(linked[i]), sum(sets[i] == sets[j] for j in linked[i])))
    return sorted(out, key=str)


def invented_rows():
    """Made-up texts: copies, a large group of edited copies, texts that only share a passage, and short ones."""
    rng = random.Random(2)
    words = [f"w{k}" for k in range(3000)]
    new = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage = new(150), new(60)
    texts = []
    for _ in range(60):
        edited = base[:]
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(150)] = rng.choice(words)
        texts.append(edited)
    texts += [new(40) + passage + new(40) for _ in range(20)] + [new(rng.randint(0, 7)) for _ in range(20)]
    pairs = [new(100) for _ in range(20)]
    texts += pairs + [p[:100 - k] for k, p in enumerate(pairs)] + [["same", "text"]] * 3
    return [(k, " ".join(t)) for k, t in enumerate(texts)]


def test_links_and_classes_equal_all_pairs(spark, odd_docs, monkeypatch):
    # Blocks of eight so that groups span several of them.
    monkeypatch.setattr(similarity_join, "BLOCK", 8)
    rows = invented_rows()
    odd = [(None if r.doc_id is None else r.doc_id + 1000, r.text) for r in odd_docs.collect()]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == by_all_pairs(rows + odd)


def test_one_document_of_each_class_stays(spark, odd_docs):
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 2, 5, 7, 8]
    assert keep_one_of_each(odd_docs.limit(0)).count() == 0


def test_different_texts_without_an_id_of_their_own_stay(spark):
    texts = ["one two three four five six", "red green blue", "red green blue", "some other words"]
    docs = spark.createDataFrame([(id, t) for id in (None, 7) for t in texts] + [(3, "red green blue")], "doc_id long, text string")
    kept = sorted((r.doc_id, r.text) for r in keep_one_of_each(docs).collect())
    assert kept == [(3, "red green blue"), (7, "one two three four five six"), (7, "some other words")]
    kept = keep_one_of_each(docs.where("doc_id is null")).collect()
    assert sorted(r.text for r in kept) == sorted(set(texts))


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(60).tolist()
    links = [*zip(order[:39], order[1:40]), *zip(order[40:59], order[41:60])]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, parent long")).collect()}
    assert found == {n: min(part) for part in (order[:40], order[40:]) for n in part}
