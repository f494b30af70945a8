"""Near words and usual forms against a comparison of all pairs."""

import itertools
import random

import pytest

from sparkfit.llm.spelling import group_spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts, factor=10):
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= factor * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


@pytest.mark.parametrize("group_words", [50_000, 20])
def test_forms_equal_those_of_all_pairs(spark, group_words):
    choose = random.Random(4)
    words = {"".join(choose.choices("abé\U0001f600", k=choose.randint(7, 9))): choose.choice([2, 3, 25, 400, 9000]) for _ in range(700)}
    words |= {"letters" + "a" * k: 3 ** (k + 1) for k in range(12)} | {"x" * 500: 2, "x" * 501: 2, "x" * 250 + "y" + "x" * 250: 30}
    rows = [(w, n - 1) for w, n in words.items()] + [(w, 1) for w in words]
    rows += [("short", 99), ("onlyonce", 1), ("", 5), (None, 7), ("nonumber", None)]
    df = spark.createDataFrame(rows, "word string, n long").repartition(3)
    got = group_spellings(df, group_words=group_words).collect()
    assert len(got) == len(words) and set(map(tuple, got)) == plain(words)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
