"""Phrases and their counters against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkfit.llm.count_filter import Packing, add_up, read_filter, write_filters
from sparkfit.llm.phrases import mine_phrases


@pytest.mark.parametrize("size,bits", [(2, 3), (2, 25), (3, 11), (5, 15), (5, 25)])
def test_filters_give_back_every_number(size, bits):
    rng = np.random.default_rng(size * bits)
    words = rng.integers(0, 1 << bits, (size, 3000))
    packing = Packing(size, bits)
    left, right = packing.pack(words)
    assert np.array_equal(np.stack(packing.unpack(left, right)), words)
    counts = rng.integers(1, 600, 3000)
    for shard_bits in (0, 2):
        parts = [write_filters(packing, *add_up(left[a:b], right[a:b], counts[a:b]), shard_bits) for a, b in ((0, 900), (900, 900), (900, 3000))]
        read = [read_filter(packing, stored, shard_bits) for filters in parts for stored in filters]
        l, r, n = add_up(*(np.concatenate(column) for column in zip(*read)))
        want = Counter()
        for gram, count in zip(words.T.tolist(), counts.tolist()):
            want[tuple(gram)] += count
        assert dict(zip(map(tuple, np.stack(packing.unpack(l, r)).T.tolist()), n.tolist())) == want


def plain(rows, min_count, top):
    grams, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    grams.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    result = []
    for lang, f in grams.items():
        n, frequent = totals[lang], {g: a for g, a in f.items() if a >= min_count}
        held = {}
        for g, a in frequent.items():
            for i in range(len(g)):
                for j in range(i + 1, len(g) + 1):
                    if j - i < len(g):
                        held[g[i:j]] = max(held.get(g[i:j], 0), a)
        scored = []
        for g, a in frequent.items():
            if len(g) > 1 and held.get(g, 0) < a:
                score, _, l, r = min((1000 * a * n // (f[g[:k]] * f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.mark.parametrize("task_phrases", [2_000_000, 300])
def test_phrases_equal_plain_counts(spark, odd_docs, task_phrases):
    choose = random.Random(5)
    parts = ["the", "The", "old", "red fox", "in spite of", "Über", "über", "ice\tcream", "x", ".", ",\n", "\r", "\x85", "one two three four five six", " "]
    rows = [(choose.choice(["en", "de", None, "und"]), " ".join(choose.choices(parts, k=choose.randint(0, 60)))) for _ in range(300)]
    rows += [("en", r.text) for r in odd_docs.collect()] + [("fr", "seul"), ("en", None)]
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = mine_phrases(df, min_count=6, top=40, task_phrases=task_phrases).collect()
    assert sorted(map(tuple, got)) == plain(rows, 6, 40)


def test_no_phrases(spark):
    df = spark.createDataFrame([("en", "two words"), (None, None)], "lang string, text string")
    assert mine_phrases(df).count() == 0 and mine_phrases(df.limit(0)).count() == 0
