"""Texts scored by a hierarchical Pitman-Yor language model.

Every preceding word is a restaurant in which the next words are seated at
tables; the end of a text precedes the first word of the next. Each new table
orders its word from a restaurant that all of them share, where the orders are
seated in turn, so what one preceding word lacks it takes from the others.
Gibbs sweeps take out all customers of a word in a restaurant and seat them
again one by one, and the predictive probabilities are averaged over the sweeps.

The model is spread over its word pairs. Between the sweeps only the tables of
each word are added up, and the pairs look them up again. Random numbers depend
on the pair and the sweep alone, so any task can repeat the sweeps so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.text_batches import find_words, mixed, text_blocks
from sparkfit.llm.tokenizing import HashTable
from sparkfit.sources.sinks import WorkTables
from sparkfit.sources.tables import read_table

DISCOUNT, STRENGTH = 0.75, 1.0
SWEEPS = 4
END = np.uint64(0x454E44)
# The most frequent words, and word pairs, travel to every task with what is known of them: at most so many.
HEAD_WORDS = 1 << 18
HEAD = 1 << 19
# Pairs are counted, and looked up for the texts, in so many turns, whose shuffle files are freed in between.
TURNS, LOOKUPS = 2, 5
# Word pairs that a task gathers before passing them on, and rows that it works on at a time.
GATHERED, AT_ONCE = 1 << 22, 1 << 17
# Pairs move between tasks in so many buckets, each packed into a few rows.
BUCKET_BITS = 9


def tokens_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, hashes, preceding hashes and row bounds of the tokens of each block; every text ends with END."""
    for block in text_blocks(column):
        words = find_words(block, fold=True)
        hashes = np.insert(words.hashes | np.uint64(1), words.rows[1:], END)
        yield block.first, hashes, np.append(END, hashes[:-1]), words.rows + np.arange(block.rows + 1)


def pair_hashes(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mixed(previous * np.uint64(0x9E3779B97F4A7C15) + words) | np.uint64(1)


def turn_of(pairs: np.ndarray, turns: int) -> np.ndarray:
    """Which of so many turns each pair belongs to."""
    return (pairs >> np.uint64(40)) % np.uint64(turns)


def bucket_of(pairs: np.ndarray) -> np.ndarray:
    """The bucket of each pair; it ascends with the hashes."""
    return pairs >> np.uint64(64 - BUCKET_BITS)


def pack(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each of the ascending ``buckets``, with the bytes of its values in every column."""
    cuts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True][:len(buckets) + 1]) if len(buckets) else np.zeros(1, dtype=np.int64)
    spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
    return pa.RecordBatch.from_arrays([pa.array(buckets[cuts[:-1]].astype(np.int32)), *(pa.array([v[a:b].tobytes() for a, b in spans], pa.binary()) for v in columns.values())],
                                      ["bucket", *columns])


def unpack(table: pa.Table, **columns: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in columns.items()]


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least so many, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def key_sums(rows: pa.Table) -> pa.Table:
    """The sums of the other columns for each ``key``, which comes first."""
    names = rows.column_names[1:]
    sums = rows.group_by("key", use_threads=False).aggregate([(name, "sum") for name in names])
    return sums.select(["key", *(f"{name}_sum" for name in names)]).rename_columns(["key", *names])


def sums_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows with the same ``key`` that a task sees, many at a time."""
    for batch in gathered(batches, GATHERED // 4):
        yield from key_sums(pa.Table.from_batches([batch])).to_batches()


def count_pairs(texts: DataFrame, turn: int) -> DataFrame:
    """``previous`` and ``word`` (hashes) of the neighbouring words of (text, training) rows that belong to the turn,
    and ``n``, how often they occur in the training rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in batches:
            training = batch.column("training").to_numpy(zero_copy_only=False)
            for first, hashes, previous, bounds in tokens_of(batch.column("text")):
                rows = len(bounds) - 1
                due = turn_of(pair_hashes(previous, hashes), TURNS) == turn
                held.append((previous[due], hashes[due], np.repeat(training[first:first + rows], np.diff(bounds))[due]))
                size += len(held[-1][0])
                if size >= GATHERED:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [*map(np.concatenate, zip(*held))]
        held.clear()
        pairs, previous, words, counts = tally(*columns)
        return pack(bucket_of(pairs), previous=previous, word=words, n=counts.astype(np.uint32))

    def tally(previous: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        pairs = pair_hashes(previous, words)
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        counts = np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.zeros(0, dtype=np.int64)
        return pairs[first], previous[order[first]], words[order[first]], counts

    def add_up(bucket: pa.Table) -> pa.Table:
        _, previous, words, counts = tally(*unpack(bucket, previous=np.uint64, word=np.uint64, n=np.uint32))
        return pa.table({"previous": previous.view(np.int64), "word": words.view(np.int64), "n": counts})

    return texts.mapInArrow(count, "bucket int, previous binary, word binary, n binary").groupBy("bucket").applyInArrow(add_up, "previous long, word long, n long")


@dataclass
class Model:
    """What the sweeps so far have left.

    ``words`` has a row for each word: ``facts`` holds its number of uses, which is also how many customers it
    has as a preceding word, and then, for the start and every sweep, the tables in its restaurant, the tables
    that order it in all restaurants, and its tables in the shared one. ``totals`` sums up the last two.
    """

    words: DataFrame
    size: int
    customers: int
    totals: list[tuple[int, int]]

    @property
    def width(self) -> int:
        return 1 + 3 * len(self.totals)


def most_frequent(rows: DataFrame, limit: int) -> DataFrame:
    """The rows with the largest ``n``: those above the least count that at most ``limit`` rows reach."""
    least, total = 1 << 62, 0
    for row in rows.groupBy("n").count().orderBy(F.desc("n")).limit(limit).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["n"]
    return rows.where(F.col("n") >= least)


Work = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def frequent_words(model: Model) -> Broadcast:
    """Hashes and facts of the most frequent words; the facts of row 0 stand for an unknown word."""
    head = most_frequent(model.words.select("key", "facts", F.col("facts")[0].alias("n")), HEAD_WORDS).select("key", "facts").toArrow()
    facts = np.concatenate([np.zeros(model.width, np.int64), *(c.flatten().to_numpy() for c in head["facts"].chunks)])
    return model.words.sparkSession.sparkContext.broadcast((head["key"].to_numpy().view(np.uint64), facts.reshape(-1, model.width)))


def with_words(pairs: DataFrame, model: Model, head: Broadcast, work: Work, schema: str,
               after_work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> tuple[DataFrame, DataFrame]:
    """Run ``work`` on batches of (previous, word, n) rows with the facts of both words; zeros where a word is new.

    Returns the results of pairs with a rare word and those of the others. Tasks know the facts of frequent words;
    rare ones meet the table of words in buckets. ``after_work`` goes over all results of a task with frequent words.
    """
    width = model.width
    # Of a preceding word only its uses and the tables in its restaurant count.
    wanted = [0, *range(1, width, 3)]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        keys = head.value[0]
        table = HashTable(len(keys) + 1)
        table.place(keys, np.arange(1, len(keys) + 1, dtype=np.int32))
        for batch in gathered(batches, AT_ONCE):
            yield batch, *(table.find(batch.column(c).to_numpy().view(np.uint64)) for c in ("previous", "word"))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[pa.RecordBatch]:
            for batch, before, after in entries(batches):
                both = (before > 0) & (after > 0)
                yield work(batch.filter(pa.array(both)), head.value[1][before[both]], head.value[1][after[both]])

        return after_work(results())

    def send(rare: np.ndarray, keys: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        """Rows packed for the buckets of their rare words; the others spread evenly."""
        buckets = bucket_of(np.where(rare, keys, pair_hashes(columns["previous"], columns["word"])))
        order = np.argsort(buckets.astype(np.uint16), kind="stable")
        return pack(buckets[order], **{name: values[order] for name, values in columns.items()})

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, before, after in entries(batches):
            due = (before == 0) | (after == 0)
            columns = {c: batch.column(c).to_numpy()[due].view(np.uint64) for c in ("previous", "word", "n")} | {"place": before[due], "next_place": after[due]}
            yield send(columns["place"] == 0, columns["previous"], columns)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, AT_ONCE):
            keys = batch.column("key").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            yield pack(bucket_of(keys[order]), key=keys[order], facts=batch.column("facts").flatten().to_numpy().reshape(-1, width)[order])

    def facts_of(keys: np.ndarray, places: np.ndarray, offered: pa.Table) -> np.ndarray:
        """Facts of frequent words by their places, and of rare ones from those offered to the bucket."""
        facts, left = head.value[1][places], np.flatnonzero(places == 0)
        known, values = unpack(offered, key=np.uint64, facts=np.int64)
        if len(known):
            order = np.argsort(known)
            found = order[np.minimum(np.searchsorted(known[order], keys[left]), len(known) - 1)]
            hit = known[found] == keys[left]
            facts[left[hit]] = values.reshape(-1, width)[found[hit]]
        return facts

    def with_previous(asked: pa.Table, offered: pa.Table) -> pa.Table:
        previous, words, n, places, after = unpack(asked, previous=np.uint64, word=np.uint64, n=np.uint64, place=np.int32, next_place=np.int32)
        columns = {"previous": previous, "word": words, "n": n, "place": after, "before": facts_of(previous, places, offered)[:, wanted]}
        return pa.Table.from_batches([send(after == 0, words, columns)])

    def with_both(asked: pa.Table, offered: pa.Table) -> pa.Table:
        previous, words, n, places, known = unpack(asked, previous=np.int64, word=np.int64, n=np.int64, place=np.int32, before=np.int64)
        before = np.zeros((len(n), width), dtype=np.int64)
        before[:, wanted] = known.reshape(-1, len(wanted))
        batch = pa.RecordBatch.from_arrays([pa.array(v) for v in (previous, words, n)], ["previous", "word", "n"])
        return pa.Table.from_batches([work(batch, before, facts_of(words.view(np.uint64), places, offered))])

    pairs = pairs.select("previous", "word", "n")
    packed = "bucket int, previous binary, word binary, n binary, place binary"
    words = model.words.select("key", "facts").mapInArrow(offer, "bucket int, key binary, facts binary").groupBy("bucket")
    rest = pairs.mapInArrow(rare, f"{packed}, next_place binary").groupBy("bucket").cogroup(words).applyInArrow(with_previous, f"{packed}, before binary")
    return rest.groupBy("bucket").cogroup(words).applyInArrow(with_both, schema), pairs.mapInArrow(frequent, schema)


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mixed(keys + np.uint64(salt) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) / float(1 << 53)


def seat(keys: np.ndarray, customers: np.ndarray, others: np.ndarray, chance: Callable[[np.ndarray, np.ndarray], np.ndarray], salt: int) -> np.ndarray:
    """Tables of each word after its customers are seated in a restaurant where other words have ``others`` tables.

    ``chance(rows, tables)`` is how likely a new table gets the word once so many have ordered it here. The first
    sixteen customers sit down one by one, later ones in groups of a sixteenth of those seated, within which the
    chances hardly change.
    """
    tables = np.minimum(customers, 1)
    left = np.flatnonzero(customers > 1)
    seated, step = np.ones(len(left), dtype=np.int64), 0
    while len(left):
        group = np.minimum(np.maximum(seated // 16, 1), customers[left] - seated)
        opening = (STRENGTH + DISCOUNT * (others[left] + tables[left])) * chance(left, tables[left])
        share = opening / (seated - DISCOUNT * tables[left] + opening)
        tables[left] += np.minimum(np.floor(group * share + uniform(keys[left], salt * 4096 + step)).astype(np.int64), group)
        seated, step = seated + group, step + 1
        going = seated < customers[left]
        left, seated = left[going], seated[going]
    return tables


def shared_chance(orders: np.ndarray, own: np.ndarray, all_orders: np.ndarray | int, all_own: int, size: int) -> np.ndarray:
    """Chance of a word in the shared restaurant; new tables there get every known word and one unseen event alike."""
    return (orders - DISCOUNT * np.minimum(own, orders) + (STRENGTH + DISCOUNT * all_own) / (size + 1)) / (all_orders + STRENGTH)


def seat_pairs(batch: pa.RecordBatch, before: np.ndarray, after: np.ndarray, totals: list[tuple[int, int]], size: int, sweeps: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables of the pairs after so many sweeps, and their chances averaged over the sweeps with known totals."""
    keys = pair_hashes(*(batch.column(c).to_numpy().view(np.uint64) for c in ("previous", "word")))
    counts = batch.column("n").to_numpy()
    tables, chances = np.minimum(counts, 1), np.zeros(len(counts))
    # A pair that was seen once has one table in every sweep.
    more = np.flatnonzero(counts > 1)
    for sweep in range(1, sweeps + 1):
        opened, (orders, own), (all_orders, all_own) = before[more, 3 * sweep - 2], after[more, 3 * sweep - 1:3 * sweep + 1].T, totals[sweep - 1]
        elsewhere, rest = orders - tables[more], all_orders - tables[more]
        tables[more] = seat(keys[more], counts[more], opened - tables[more], lambda rows, here: shared_chance(elsewhere[rows] + here, own[rows], rest[rows] + here, all_own, size), sweep)
        if sweep < len(totals):
            opened, (orders, own) = before[:, 3 * sweep + 1], after[:, 3 * sweep + 2:3 * sweep + 4].T
            new = (STRENGTH + DISCOUNT * opened) * shared_chance(orders, own, *totals[sweep], size)
            chances += (counts - DISCOUNT * tables + new) / (before[:, 0] + STRENGTH)
    return tables, chances / max(len(totals) - 1, 1)


def fit_model(pairs: DataFrame, work: WorkTables, sweeps: int = SWEEPS) -> Model:
    """Run the sweeps over all pairs of the training rows; each passes on the tables of every word."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Uses, pairs and single pairs of both words, as far as a task sees them."""
        def both() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                previous, words, n = (batch.column(c).to_numpy() for c in ("previous", "word", "n"))
                none, one, single = np.zeros_like(n), np.ones_like(n), (n == 1).astype(np.int64)
                values = [(previous, words), (none, n), (one, none), (none, one), (single, none), (none, single)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(v)) for v in values], names)

        for batch in sums_by_key(both()):
            order = np.argsort(batch.column("key").to_numpy().view(np.uint64))
            columns = {name: batch.column(name).to_numpy()[order] for name in names}
            yield pack(bucket_of(columns["key"].view(np.uint64)), **columns)

    def add_sides(bucket: pa.Table) -> pa.Table:
        return key_sums(pa.table(dict(zip(names, unpack(bucket, **dict.fromkeys(names, np.int64))))))

    names = ["key", "uses", "opened", "orders", "single_before", "single_after"]
    sums = pairs.where("n > 0").select("previous", "word", "n").mapInArrow(sides, "bucket int, " + ", ".join(f"{name} binary" for name in names))
    every = work.write(sums.groupBy("bucket").applyInArrow(add_sides, ", ".join(f"{name} long" for name in names)))
    size, customers, orders, once = every.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("uses", "orders")), F.count_if(F.col("uses") == 1)).first()
    # A word that was used once has one customer and one table everywhere, so the sweeps pass it by.
    words = every.where("uses > 1").select("key", "single_before", "single_after", F.array("uses", "opened", "orders", F.lit(1).cast("long")).alias("facts"))
    model = Model(words, size, customers, [(orders, size)])
    repeated = work.write(pairs.where("n > 1"))
    for sweep in range(1, sweeps + 1):
        totals = [*model.totals]

        def add_up(batch: pa.RecordBatch, before: np.ndarray, after: np.ndarray, totals: list = totals, sweep: int = sweep) -> pa.RecordBatch:
            tables = seat_pairs(batch, before, after, totals, size, sweep)[0]
            none = np.zeros(len(tables), dtype=np.int64)
            keys = np.concatenate([batch.column(c).to_numpy() for c in ("previous", "word")])
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.r_[tables, none]), pa.array(np.r_[none, tables])], ["key", "opened", "orders"])

        def seat_orders(batches: Iterator[pa.RecordBatch], all_own: int = totals[-1][1], sweep: int = sweep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, orders, own = (batch.column(c).to_numpy() for c in ("key", "orders", "own"))
                own = seat(keys.view(np.uint64), orders, all_own - own, lambda rows, here: 1 / (size + 1), sweep)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "single_before", "single_after", "facts", "opened", "orders")), pa.array(own)],
                                                 ["key", "single_before", "single_after", "facts", "opened", "orders", "own"])

        head = frequent_words(model)
        rare, frequent = with_words(repeated, model, head, add_up, "key long, opened long, orders long", sums_by_key)
        sums = rare.union(frequent).groupBy("key").agg(F.sum("opened").alias("opened"), F.sum("orders").alias("orders"))
        plus = lambda single, more: (F.col(single) + F.coalesce(more, F.lit(0))).alias(more)
        grown = model.words.join(sums, "key", "left").select("key", "single_before", "single_after", "facts", plus("single_before", "opened"),
                                                             plus("single_after", "orders"), F.element_at("facts", -1).alias("own"))
        grown = grown.mapInArrow(seat_orders, "key long, single_before long, single_after long, facts array<long>, opened long, orders long, own long")
        before, model.words = model.words, work.write(grown.select("key", "single_before", "single_after", F.concat("facts", F.array("opened", "orders", "own")).alias("facts")))
        if sweep > 1:
            work.remove(before)
        head.destroy()
        model.totals.append(tuple(once + n for n in model.words.agg(*(F.coalesce(F.sum(F.element_at("facts", k)), F.lit(0)) for k in (-2, -1))).first()))
    before, singles = model.words, every.where("uses = 1").select("key", F.array_repeat(F.lit(1).cast("long"), model.width).alias("facts"))
    model.words = work.write(before.select("key", "facts").union(singles))
    work.remove(repeated, every, before)
    return model


def score_pairs(pairs: DataFrame, model: Model, head: Broadcast) -> tuple[DataFrame, DataFrame]:
    """For (previous, word, n) rows: ``pair``, a hash of both words, ``n``, ``uses`` of the word in training and
    ``score``, the logarithm (base 10) of its chance after the preceding word. Pairs with a rare word come first."""
    totals, size = model.totals, model.size

    def score(batch: pa.RecordBatch, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
        chances = seat_pairs(batch, before, after, totals, size, len(totals) - 1)[1]
        keys = pair_hashes(*(batch.column(c).to_numpy().view(np.uint64) for c in ("previous", "word")))
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("n"), pa.array(np.ascontiguousarray(after[:, 0])),
                                           pa.array(np.log10(chances).astype(np.float32))], ["pair", "n", "uses", "score"])

    return with_words(pairs, model, head, score, "pair long, n long, uses long, score float")


def score_texts(docs: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score all of them.

    Returns ``id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram model) and ``score``
    (this model), both log10 probabilities of the whole text. All unseen words
    count as one event. Null and empty texts consist of their end alone; very
    long ones are read whole, in blocks; rows that repeat an id are texts of
    their own. Without training rows every token is unseen.
    """
    work = WorkTables(docs.sparkSession, "language_model")
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = [work.write(count_pairs(rows.select("text", "training"), turn)) for turn in range(TURNS)]
    counted = reduce(DataFrame.union, counts)
    model = fit_model(counted, work)
    words, parts = frequent_words(model), []
    for counts_of_turn in counts:
        parts += map(work.write, score_pairs(counts_of_turn, model, words))
        work.remove(counts_of_turn)
    words.destroy()
    work.remove(model.words)
    scored = reduce(DataFrame.union, parts)
    head = most_frequent(scored, HEAD).toArrow()
    keys, tokens = head["pair"].to_numpy().view(np.uint64), model.customers + model.size + 1
    uses, scores = (np.append(0, head[c].to_numpy()) for c in ("uses", "score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the frequent pairs of each text, and its other pairs by turn."""
        table = HashTable(len(keys) + 1)
        table.place(keys, np.arange(1, len(keys) + 1, dtype=np.int32))
        base = np.append(0, np.log10((uses[1:] + 1) / tokens))
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, hashes, previous, bounds in tokens_of(batch.column("text")):
                size, pairs = len(bounds) - 1, pair_hashes(previous, hashes)
                entries, turns = table.find(pairs), turn_of(pairs, LOOKUPS)
                sums = [np.add.reduceat(v[entries], bounds[:-1]) for v in ((uses > 0).astype(np.int64), base, scores.astype(np.float64))]
                left = [np.flatnonzero((entries == 0) & (turns == turn)) for turn in range(LOOKUPS)]
                lists = [pa.Array.from_buffers(pa.binary(), size, [None, *map(pa.py_buffer, ((8 * np.searchsorted(rest, bounds)).astype(np.int32), pairs[rest]))]) for rest in left]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, size), pa.array(np.arange(row, row + size)), pa.array(np.diff(bounds)), *map(pa.array, sums), *lists],
                                                 ["id", "row", "n_tokens", "n_known", "base_score", "score", *left_over])
                row += size

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs to look up and the rows of their texts."""
        for batch in gathered(batches, AT_ONCE // 8):
            sizes = pc.binary_length(batch.column(1)).to_numpy() // 8
            pairs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
            order = np.argsort(pairs)
            yield pack(bucket_of(pairs[order]), pair=pairs[order], row=np.repeat(batch.column(0).to_numpy(), sizes)[order])

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is known of the pairs."""
        for batch in gathered(batches, GATHERED // 4):
            pairs, uses, scores = (batch.column(c).to_numpy() for c in ("pair", "uses", "score"))
            order = np.argsort(pairs.view(np.uint64))
            yield pack(bucket_of(pairs.view(np.uint64)[order]), pair=pairs[order], uses=uses[order], score=scores[order])

    def answer(asked: pa.Table, offered: pa.Table) -> pa.Table:
        """Uses and scores of the pairs of a bucket, packed by the rows of the texts."""
        (pairs, rows), (known, uses, scores) = unpack(asked, pair=np.uint64, row=np.int64), unpack(offered, pair=np.uint64, uses=np.int64, score=np.float32)
        order = np.argsort(known)
        places = order[np.searchsorted(known[order], pairs)] if len(pairs) else np.zeros(0, dtype=np.int64)
        buckets = rows % (1 << BUCKET_BITS)
        order = np.argsort(buckets.astype(np.uint16), kind="stable")
        return pa.Table.from_batches([pack(buckets[order], row=rows[order], uses=uses[places[order]], score=scores[places[order]])])

    def add_up(answers: pa.Table) -> pa.Table:
        rows, uses, scores = unpack(answers, row=np.int64, uses=np.int64, score=np.float32)
        rows, places = np.unique(rows, return_inverse=True)
        sums = (np.bincount(places, v, len(rows)) for v in (uses > 0, np.log10((uses + 1) / tokens), scores))
        return pa.table([pa.array(rows), *map(pa.array, sums)], ["row", *measures]).cast(pa.schema({"row": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}))

    left_over, measures = [f"pairs_{turn}" for turn in range(LOOKUPS)], ["n_known", "base_score", "score"]
    kind = rows.schema["id"].dataType.simpleString()
    found = work.write(rows.select("id", "text").mapInArrow(score, f"id {kind}, row long, n_tokens long, n_known long, base_score double, score double, "
                                                            + ", ".join(f"{c} binary" for c in left_over)))
    sums = []
    for turn, column in enumerate(left_over):
        # The turn of a pair from its hash, as in turn_of.
        offers = scored.where(F.shiftrightunsigned("pair", 40) % LOOKUPS == turn).select("pair", "uses", "score").mapInArrow(offer, "bucket int, pair binary, uses binary, score binary")
        asked = found.select("row", column).mapInArrow(ask, "bucket int, pair binary, row binary")
        answers = asked.groupBy("bucket").cogroup(offers.groupBy("bucket")).applyInArrow(answer, "bucket int, row binary, uses binary, score binary")
        sums.append(work.write(answers.groupBy("bucket").applyInArrow(add_up, "row long, n_known long, base_score double, score double")))
    work.remove(*parts)
    more = reduce(DataFrame.union, sums).groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in measures))
    whole = found.drop(*left_over).join(more, "row", "left").withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in measures})
    return whole.select(F.col("id").alias(id), "n_tokens", "n_known", F.lit(model.customers).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(id: Column) -> Column:
    """A fixed seventh of the documents, which the model doesn't learn from."""
    return F.crc32(id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the language model of the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    scores = score_texts(docs, F.coalesce(~held_out(F.col("doc_id")), F.lit(True)))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
