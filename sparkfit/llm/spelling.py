"""Words that differ by one letter, and the usual form of each.

Two words one letter apart agree in their first or in their last half, so words
meet in groups that share such a half. There they are arranged in a trie by how
often successive groups of letters occur in them. One inserted, deleted or
replaced letter raises at most one of these counts by one and lowers at most
one, so the search for a word's neighbours goes down the trie with one surplus
and one deficit to spend. The words at the leaves it reaches are compared letter
by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table

# Letters whose counts are a level of the trie each; all other characters fall to the levels in turn.
LEVEL_LETTERS = "eaintrsolu"

# Words of a group that one task searches together; larger groups are split into blocks.
GROUP_WORDS = 50_000

# Words a task holds on average.
TASK_WORDS = 250_000

# Words whose searches run side by side, which bounds the memory for the paths they follow.
SEARCH_WORDS = 20_000


@dataclass
class Letters:
    """Words end to end as code points."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Letters:
        lengths = np.array([len(w) for w in words], np.int64)
        return cls(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(lengths) - lengths, lengths)

    def counts(self) -> np.ndarray:
        """How often the letters of each level occur in every word."""
        levels = len(LEVEL_LETTERS)
        own = np.arange(256) % levels
        own[[ord(c) for c in LEVEL_LETTERS]] = np.arange(levels)
        level = np.where(self.codes < 256, own[np.minimum(self.codes, 255)], self.codes % levels)
        word = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(word * levels + level, minlength=len(self.lengths) * levels).reshape(-1, levels)

    def shared(self, a: np.ndarray, b: np.ndarray, from_end: bool) -> np.ndarray:
        """Letters that the words of each pair share from the start or from the end."""
        limit, found, left = np.minimum(self.lengths[a], self.lengths[b]), np.zeros(len(a), np.int64), np.arange(len(a))
        at_a, at_b = ((self.starts[x] + self.lengths[x] - 1 if from_end else self.starts[x]) for x in (a, b))
        step, k = -1 if from_end else 1, 0
        while len(left):
            left = left[limit[left] > k]
            left = left[self.codes[at_a[left] + step * k] == self.codes[at_b[left] + step * k]]
            k += 1
            found[left] = k
        return found


class CountTrie:
    """Words of several groups by the counts of their letters, level by level."""

    def __init__(self, groups: np.ndarray, counts: np.ndarray):
        """The words must be sorted by group and counts."""
        self.counts, self.base = counts, int(counts.max(initial=0)) + 3
        new = np.r_[True, groups[1:] != groups[:-1]]
        nodes = np.cumsum(new) - 1
        self.roots, self.edges = nodes, []
        for level in range(counts.shape[1]):
            new[1:] |= counts[1:, level] != counts[:-1, level]
            firsts = np.flatnonzero(new)
            # An edge is a parent with a count; in this order edges are sorted, and their numbers are those of the children.
            self.edges.append((nodes[firsts] * self.base + counts[firsts, level] + 1, np.r_[firsts[1:], len(groups)]))
            nodes = np.cumsum(new) - 1
        self.firsts, self.stops = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(groups)]

    def candidates(self, words: np.ndarray, roots: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a position in ``roots`` and a stored word behind ``words`` there that one letter more and one less can join."""
        asks, nodes = np.arange(len(roots)), roots
        surplus, deficit = np.zeros(len(roots), bool), np.zeros(len(roots), bool)
        for level, (edges, stops) in enumerate(self.edges):
            paths = []
            for change in (-1, 0, 1):
                open_ = ~surplus if change > 0 else ~deficit if change < 0 else np.ones(len(asks), bool)
                wanted = nodes[open_] * self.base + counts[asks[open_], level] + 1 + change
                child = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
                # Paths that only lead to words at or before the asking one end here: those pairs are found from the other side.
                going = (edges[child] == wanted) & (stops[child] - 1 > words[asks[open_]])
                paths.append((asks[open_][going], child[going], surplus[open_][going] | (change > 0), deficit[open_][going] | (change < 0)))
            asks, nodes, surplus, deficit = (np.concatenate(parts) for parts in zip(*paths))
        sizes = self.stops[nodes] - self.firsts[nodes]
        ends = np.cumsum(sizes)
        found = np.repeat(self.firsts[nodes] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        asks = np.repeat(asks, sizes)
        later = found > words[asks]
        return asks[later], found[later]


def one_apart(letters: Letters, a: np.ndarray, b: np.ndarray, size: np.ndarray, by_end: np.ndarray) -> np.ndarray:
    """Which pairs differ by one letter and belong to their group.

    ``size`` is the length of the shorter word in the pairs of a group. Pairs that
    share both halves belong to the group of the first one.
    """
    fitting = np.minimum(letters.lengths[a], letters.lengths[b]) == size
    if not fitting.all():
        result = np.zeros(len(a), bool)
        result[fitting] = one_apart(letters, a[fitting], b[fitting], size[fitting], by_end[fitting])
        return result
    shorter, longer = size, np.maximum(letters.lengths[a], letters.lengths[b])
    start, end = letters.shared(a, b, False), letters.shared(a, b, True)
    near = np.where(shorter == longer, start + end == shorter - 1, (longer - shorter == 1) & (start + end >= shorter))
    return near & ~(by_end & (start >= shorter // 2))


def _groups(word: Column, min_length: int) -> Column:
    """The halves by which a word meets words of its own length or one letter longer, and of one letter less."""
    length = F.length(word)
    found = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        for by_end, part in ((False, F.substring(word, F.lit(1), half)), (True, F.right(word, shorter - half))):
            found.append(F.when(shorter >= min_length, F.struct(F.xxhash64(shorter, F.lit(by_end), part).alias("group"), shorter.alias("size"), F.lit(by_end).alias("by_end"))))
    return F.filter(F.array(*found), lambda g: g.isNotNull())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among those of one partition, in both directions."""
    rows = pa.Table.from_batches(held) if (held := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    groups, stored, size, by_end = (rows[c].to_numpy() for c in ("group", "stored", "size", "by_end"))
    letters = Letters.of(rows["word"].to_pylist())
    counts = letters.counts()
    # Stored words come first, in the order of the trie.
    order = np.lexsort([*counts.T[::-1], groups, ~stored])
    kept = int(stored.sum())
    trie = CountTrie(groups[order[:kept]], counts[order[:kept]])
    known = groups[order[:kept]]
    for low in range(0, len(order), SEARCH_WORDS):
        asking = order[low:low + SEARCH_WORDS]
        root = np.minimum(np.searchsorted(known, groups[asking]), kept - 1)
        places = np.where(stored[asking], np.arange(low, low + len(asking)), -1)
        here = known[root] == groups[asking]
        asking, places, root = asking[here], places[here], trie.roots[root[here]]
        asks, found = trie.candidates(places, root, counts[asking])
        a, b = asking[asks], order[found]
        near = one_apart(letters, a, b, size[a], by_end[a])
        left, right = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
        yield pa.RecordBatch.from_arrays([rows[c].take(pa.array(i)).combine_chunks() for c, i in (("word", left), ("word", right), ("n", right))],
                                         ["word", "near", "near_n"])


def near_words(words: DataFrame, min_length: int, group_words: int = GROUP_WORDS) -> DataFrame:
    """All ordered pairs of words one letter apart: word, near, near_n. ``words`` has distinct ``word`` and their ``n``."""
    rows = words.select("word", "n", F.explode(_groups(F.col("word"), min_length)).alias("g")).select("word", "n", "g.*")
    # At most one group for every so many rows is large, so this table is small beside the words.
    large = rows.groupBy("group").count().where(F.col("count") > group_words).select("group", F.ceil(F.col("count") / group_words).alias("blocks"))
    rows = rows.join(F.broadcast(large), "group", "left")
    # A word of a large group is stored in one block and looks for its neighbours there and in all later ones.
    own = F.pmod(F.hash("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    rows = rows.withColumn("own", own).withColumn("block", F.explode(F.sequence("own", (F.coalesce("blocks", F.lit(1)) - 1).cast("int"))))
    rows = rows.select((F.col("group") + F.col("block")).alias("group"), (F.col("block") == F.col("own")).alias("stored"), "size", "by_end", "word", "n")
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * words.count() // TASK_WORDS)
    return rows.repartition(tasks, "group").mapInArrow(_search, "word string, near string, near_n long")


def group_spellings(words: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10,
                    group_words: int = GROUP_WORDS) -> DataFrame:
    """Tell for every word which near word it is probably a misspelling of.

    ``words`` has a ``word`` and a number ``n`` on each row; equal words are
    added up. Words with fewer than ``min_length`` characters or ``min_count``
    occurrences, and null words or numbers, are left out. Words are near if they differ
    by one inserted, deleted or replaced character. A word's ``form`` is its
    near word with the largest n, the smallest one on ties, if that occurs at
    least ``factor`` times as often, else NULL. ``root`` follows the forms to the last
    one and is the word itself where it has no form.

    Returns word, form, root, n, n_near (number of near words) and form_n.
    """
    spark = words.sparkSession
    counts = (words.where((F.length("word") >= min_length) & F.col("n").isNotNull()).groupBy("word")
              .agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= min_count))
    counts = write_table(counts, work_path(spark, "spelling_words"))
    near = near_words(counts, min_length, group_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= factor * F.col("n")
    found = write_table(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.col1")).alias("form_n")), work_path(spark, "spelling_forms"))

    # Every round doubles the steps that a root lies ahead; forms are ever more frequent, so the steps are few.
    roots, longer = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), True
    while longer:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = write_table(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            work_path(spark, "spelling_roots"))
        longer = not moved.where("moved").isEmpty()
        roots = moved.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
