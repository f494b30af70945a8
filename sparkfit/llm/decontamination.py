"""Documents that contain benchmark items, found in a latent semantic space.

Documents are cut into overlapping passages. A randomised singular value
decomposition of their TF-IDF vectors over the benchmark's own words, summed
up by the tasks, gives a space of few dimensions in which passages are
compared with the items by cosine. What comes near an item is then checked
on the text by the longest common subsequence of words, with a closer look
at the item's answer where the rest was reworded. Items of a few words are
looked for as they stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.text_batches import LETTERS, find_words, run_hashes, text_blocks
from sparkfit.session import work_path
from sparkfit.sources.sinks import write_numbered, write_table
from sparkfit.sources.tables import read_table

PASSAGE, STRIDE = 32, 16
DIMENSIONS = 128
NEAR = 0.5
# Shares of an item's words that a text must have in order: as a copy, or reworded with the answer kept.
COPIED, REWORDED, ANSWERED = 0.8, 0.65, 0.8
# Items with fewer words are only found word for word.
LEAST_WORDS = 8
# Runs of fewer words than this are ordinary phrases, which clean texts share with items by chance.
SHORTEST = 4
# Words that more than one in so many items uses say little about any of them.
SHARED = 50
# Items searched for together; their words and vectors travel to every task.
ITEMS = 500


@dataclass
class Items:
    """Benchmark items as lists of word hashes, and their telling words in ascending order."""

    ids: list
    words: list[np.ndarray]
    answers: list[int]
    terms: np.ndarray

    @classmethod
    def read(cls, ids: Sequence, texts: Sequence[str | None], answers: Sequence[str | None]) -> Items | None:
        found = []
        for id, text, answer in zip(ids, texts, answers):
            text = text or ""
            # Without an answer of its own, an item's last sentence counts as the answer.
            tail = answer if answer else text.rstrip(" .!?\n").replace("\n", ". ").rpartition(". ")[2]
            words, last = (hashed_words(part) for part in (text + (f" {answer}" if answer else ""), tail))
            if len(words) >= LEAST_WORDS:
                found.append((id, words, len(last)))
        if not found:
            return None
        kept, words, lasts = zip(*found)
        terms, uses = np.unique(np.concatenate([np.unique(w) for w in words]), return_counts=True)
        telling = terms[uses <= max(2, len(kept) // SHARED)]
        # An item made of words that others use too is looked for by all of them.
        plain = [w for w in words if np.isin(w, telling).sum() < LEAST_WORDS // 2]
        return cls(list(kept), list(words), list(lasts), np.unique(np.concatenate([telling, *plain])))


def hashed_words(text: str) -> np.ndarray:
    """Hashes of a text's words without case and punctuation."""
    return np.concatenate([np.zeros(0, np.uint64), *[find_words(b, LETTERS, fold=True).hashes for b in text_blocks(pa.array([text]))]])


def short_item(text: str | None, answer: str | None) -> np.ndarray | None:
    """Word hashes of an item that is only looked for word for word; its answer counts where the rest is too short."""
    text, answer = text or "", answer or ""
    words = hashed_words(f"{text} {answer}")
    if not SHORTEST <= len(words) < LEAST_WORDS:
        return None
    asked = hashed_words(text)
    return asked if len(asked) >= SHORTEST else words


def find_short_items(docs: DataFrame, items: list[np.ndarray]) -> DataFrame:
    """Documents among (id, text) rows that hold all words of an item side by side: (id, item, word), with the first place."""
    runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for width in sorted({len(words) for words in items}):
        numbers = np.array([k for k, words in enumerate(items) if len(words) == width])
        hashes = np.concatenate([run_hashes(items[k], width) for k in numbers])
        order = np.argsort(hashes, kind="stable")
        runs[width] = hashes[order], numbers[order]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = find_words(block, LETTERS, fold=True)
                owner = words.row_of_each()
                for width, (wanted, numbers) in runs.items():
                    found = run_hashes(words.hashes, width)
                    first, last = (np.searchsorted(wanted, found, side) for side in ("left", "right"))
                    # Several items may have the same words; a run must not reach into the next text.
                    places = np.flatnonzero((last > first) & (owner[:len(found)] == owner[width - 1:]))
                    uses = (last - first)[places]
                    item = numbers[np.repeat(first[places] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())]
                    places = np.repeat(places, uses)
                    _, once = np.unique(owner[places] * len(items) + item, return_index=True)
                    if len(once):
                        rows = owner[places[once]]
                        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows + block.first)), pa.array(item[once], pa.int64()),
                                                          pa.array(places[once] - words.rows[rows], pa.int64())], ["id", "item", "word"])

    return docs.mapInArrow(search, f"id {docs.schema['id'].dataType.simpleString()}, item long, word long")


def find_terms(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Number of each hash among the sorted terms, −1 for others."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


def term_places(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each (id, text) row with at least two of the terms: ``places`` (word numbers) and ``terms``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = find_words(block, LETTERS, fold=True)
                found = find_terms(terms, words.hashes)
                hits = np.flatnonzero(found >= 0)
                cuts = np.searchsorted(hits, words.rows)
                rows = np.flatnonzero(np.diff(cuts) > 1)
                parts = [(hits[a:b] - first, found[hits[a:b]]) for a, b, first in zip(cuts[rows], cuts[rows + 1], words.rows[rows])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows + block.first)), *[pa.array([p[k].astype("<i4").tobytes() for p in parts], pa.binary())
                                                                             for k in (0, 1)]], ["id", "places", "terms"])

    return docs.mapInArrow(places, f"id {docs.schema['id'].dataType.simpleString()}, places binary, terms binary")


@dataclass
class Passages:
    """TF-IDF entries of passages: entry k has ``terms[k]`` and belongs to the passage that ``starts`` tells."""

    rows: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def cut(cls, places: Sequence[np.ndarray], terms: Sequence[np.ndarray]) -> Passages:
        """Each word lies in the passage that starts in its stride and in the one before."""
        row = np.repeat(np.arange(len(places), dtype=np.int64), [len(p) for p in places])
        place, term = (np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int64) for part in (places, terms))
        number = place // STRIDE
        earlier = number > 0
        row, number, term = np.append(row, row[earlier]), np.append(number, number[earlier] - 1), np.append(term, term[earlier])
        size, numbers = term.max(initial=0) + 1, number.max(initial=0) + 1
        entries, counts = np.unique((row * numbers + number) * size + term, return_counts=True)
        passage, term = np.divmod(entries, size)
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        return cls(passage[starts] // numbers, passage[starts] % numbers, starts, term, counts)

    def with_terms(self, least: int) -> Passages:
        """Only the passages with at least so many different terms."""
        return self.only(np.diff(np.append(self.starts, len(self.terms))) >= least)

    def only(self, kept: np.ndarray) -> Passages:
        sizes = np.diff(np.append(self.starts, len(self.terms)))
        entries = np.repeat(kept, sizes)
        return Passages(self.rows[kept], self.numbers[kept], np.cumsum(sizes[kept]) - sizes[kept], self.terms[entries], self.counts[entries])

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Entries of unit-length TF-IDF vectors."""
        raw = (1 + np.log(self.counts)) * idf[self.terms]
        lengths = np.sqrt(np.add.reduceat(raw**2, self.starts))
        return (raw / np.repeat(np.maximum(lengths, 1e-9), np.diff(np.append(self.starts, len(raw))))).astype(np.float32)

    def times(self, matrix: np.ndarray, idf: np.ndarray) -> np.ndarray:
        return np.add.reduceat(matrix[self.terms] * self.weights(idf)[:, None], self.starts, axis=0)


def batch_passages(batch: pa.RecordBatch, least: int) -> Iterator[tuple[int, Passages]]:
    """Passages of a batch of term places in parts of a few hundred documents, each with its first row."""
    for first in range(0, batch.num_rows, 256):
        part = batch.slice(first, 256)
        places, terms = ([np.frombuffer(b, "<i4") for b in part.column(c).to_pylist()] for c in ("places", "terms"))
        found = Passages.cut(places, terms).with_terms(least)
        if len(found.starts):
            yield first, found


def summed(parts: DataFrame) -> np.ndarray:
    """Add up rows of (``slice``, ``total``), one array per slice, and join the slices."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, total in zip(batch.column("slice").to_pylist(), batch.column("total").to_pylist()):
                sums[number] = sums.get(number, 0) + np.frombuffer(total, np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["slice", "total"])

    rows = parts.repartition("slice").mapInArrow(add, "slice int, total binary").collect()
    return np.concatenate([np.zeros(0), *[np.frombuffer(r["total"], np.float64) for r in sorted(rows, key=lambda r: r["slice"])]])


def in_slices(total: np.ndarray) -> pa.RecordBatch:
    parts = np.array_split(total.ravel(), 16)
    return pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "total"])


def passage_frequencies(found: DataFrame, size: int) -> np.ndarray:
    """How many passages have each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for _, passages in batch_passages(batch, 1):
                total += np.bincount(passages.terms, minlength=size)
        yield in_slices(total)

    total = summed(found.mapInArrow(count, "slice int, total binary"))
    return total if len(total) else np.zeros(size)


def latent_space(found: DataFrame, idf: np.ndarray, items: Passages) -> np.ndarray:
    """Right singular vectors (terms × dimensions) of corpus passages and items together.

    One pass multiplies the passages' second-moment matrix with random
    directions; the decomposition follows from that product (Halko et al.,
    "Finding structure with randomness", 2011, section 5.5). The items weigh as
    much as the whole corpus, so the space has room for what sets them apart.
    """
    size = len(idf)
    width = min(DIMENSIONS, size)
    random = np.random.default_rng(17).standard_normal((size, width)).astype(np.float32)

    def spread(passages: Passages) -> np.ndarray:
        owner = np.repeat(np.arange(len(passages.starts)), np.diff(np.append(passages.starts, len(passages.terms))))
        order = np.argsort(passages.terms, kind="stable")
        terms, firsts = np.unique(passages.terms[order], return_index=True)
        rows = passages.times(random, idf)[owner[order]] * passages.weights(idf)[order, None]
        out = np.zeros((size, width))
        out[terms] = np.add.reduceat(rows, firsts, axis=0)
        return out

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((size, width)), 0
        for batch in batches:
            for _, passages in batch_passages(batch, 2):
                passages = passages.only(passages.numbers % 2 == 0)  # these hold every word once
                total += spread(passages) if len(passages.starts) else 0
                count += len(passages.starts)
        yield in_slices(np.append(total, count))

    total = summed(found.mapInArrow(sketch, "slice int, total binary"))
    product = spread(items) / len(items.starts)
    if len(total) and total[-1]:
        product += total[:-1].reshape(size, width) / total[-1]
    core = random.T @ product
    values, turned = np.linalg.eigh((core + core.T) / 2)
    kept = values > 1e-6 * values[-1]
    vectors, _, _ = np.linalg.svd(product @ turned[:, kept] / np.sqrt(values[kept]), full_matrices=False)
    return vectors.astype(np.float32)


def unit_rows(found: np.ndarray) -> np.ndarray:
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class Uses:
    """How often items have terms: those of term t are ``starts[t]`` to ``starts[t + 1]``."""

    starts: np.ndarray
    items: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, known: list[np.ndarray], size: int) -> Uses:
        """From the term numbers of each item's words, −1 for other words."""
        pairs = np.concatenate([terms[terms >= 0] * len(known) + item for item, terms in enumerate(known)])
        pairs, counts = np.unique(pairs, return_counts=True)
        return cls(np.searchsorted(pairs // len(known), np.arange(size + 1)), pairs % len(known), counts)

    def found(self, rows: np.ndarray, terms: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """How many words of each item (column) the terms of each row make up."""
        first, users = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        each = np.repeat(first - np.cumsum(users) + users, users) + np.arange(users.sum())
        return np.bincount(np.repeat(rows, users) * shape[1] + self.items[each], self.counts[each], shape[0] * shape[1]).reshape(shape)


def may_hold(passages: Passages, uses: Uses, needed: np.ndarray, reach: int) -> np.ndarray:
    """Which items (columns) have enough of their terms around each passage to be contained there.

    The passage itself has to have two words of the item among its terms.
    ``reach`` is the number of passages that the text of an item can extend to either side.
    """
    areas = passages.numbers // reach
    areas, area = np.unique(passages.rows * (areas.max() + 2) + areas, return_inverse=True)
    size = len(uses.starts) - 1
    passage = np.repeat(np.arange(len(area)), np.diff(np.append(passages.starts, len(passages.terms))))
    entries = np.unique(area[passage] * size + passages.terms)
    found = uses.found(*np.divmod(entries, size), (len(areas), len(needed)))
    around = found.copy()
    next_to = np.flatnonzero(np.diff(areas) == 1)
    around[next_to] += found[next_to + 1]
    around[next_to + 1] += found[next_to]
    return (around >= needed)[area] & (uses.found(passage, passages.terms, (len(area), len(needed))) >= 2)


def near_passages(found: DataFrame, space: np.ndarray, idf: np.ndarray, items: Passages, known: list[np.ndarray]) -> DataFrame:
    """(id, item, place): passages near an item, by the item's number and the passage's first word.

    ``known`` has the term numbers of each item's words. Passages are left out
    where the text around them lacks the words to contain the item.
    """
    wanted = unit_rows(items.times(space, idf)).T
    uses = Uses.of(known, len(idf))
    # All words that aren't terms may match; the others have to make up the rest.
    needed = np.array([REWORDED * len(terms) - (terms < 0).sum() - 1e-6 for terms in known])
    reach = max(map(len, known)) // STRIDE + 3
    owner = items.rows
    # A passage that holds half of an item's passage has at least half of its terms.
    least = max(1, int(np.diff(np.append(items.starts, len(items.terms))).min()) // 2)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, passages in batch_passages(batch, 1):
                possible = may_hold(passages, uses, needed, reach)
                kept = possible.any(axis=1) & (np.diff(np.append(passages.starts, len(passages.terms))) >= least)
                if not kept.any():
                    continue
                passages, possible = passages.only(kept), possible[kept]
                passage, query = np.nonzero((unit_rows(passages.times(space, idf)) @ wanted >= NEAR) & possible[:, owner])
                if len(passage):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(first + passages.rows[passage])), pa.array(owner[query]),
                         pa.array(passages.numbers[passage] * STRIDE)], ["id", "item", "place"])

    return found.mapInArrow(search, f"id {found.schema['id'].dataType.simpleString()}, item long, place long")


def common_words(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words of ``item`` belong to a longest common subsequence with ``text``."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    # Bit-parallel recurrence (Hyyrö, 2004): a zero bit marks where the length grows.
    row, rows = full, []
    for word in text.tolist():
        match = places.get(word, 0)
        if match:
            row = (row + (row & match) | row & ~match) & full
        rows.append(row)
    out = np.zeros(len(item), dtype=bool)
    k, t = len(item) - 1, len(rows) - 1
    while k >= 0 and t >= 0:
        if rows[t] >> k & 1:
            k -= 1
        elif t and not rows[t - 1] >> k & 1:
            t -= 1
        else:
            out[k] = True
            k, t = k - 1, t - 1
    return out


def find_items(docs: DataFrame, items: Items) -> DataFrame:
    """Documents among (id, text) rows that contain items, as (id, item, word, share, answer_share)."""
    spark = docs.sparkSession
    kind = docs.schema["id"].dataType.simpleString()
    places = [np.arange(len(w)) for w in items.words]
    known = [find_terms(items.terms, w) for w in items.words]
    own = Passages.cut([p[k >= 0] for p, k in zip(places, known)], [k[k >= 0] for k in known])
    # The last passages of an item hold few of its words.
    tails = own.numbers * STRIDE + STRIDE > np.array([len(w) for w in items.words])[own.rows]
    own = own.only(~tails | (own.numbers == 0))
    found = write_table(term_places(docs, items.terms), work_path(spark, "decontamination"))
    frequencies = passage_frequencies(found, len(items.terms))
    idf = np.log((frequencies.max(initial=1) * 10 + 1) / (frequencies + 1))
    near = near_passages(found, latent_space(found, idf, own), idf, own, known)
    near = near.groupBy("id").agg(F.collect_set(F.struct("item", "place")).alias("near"))
    near = write_table(near, work_path(spark, "decontamination")).withColumnRenamed("id", "near_id")
    # Joined alike at every size, whether or not the candidates would fit in memory.
    texts = docs.join(near.hint("merge"), docs["id"].eqNullSafe(near["near_id"])).select("id", "text", "near")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k, (text, near) in enumerate(zip(batch.column("text").to_pylist(), batch.column("near").to_pylist())):
                words = hashed_words(text or "")
                best: dict[int, tuple] = {}
                for item, place in sorted((n["item"], n["place"]) for n in near):
                    wanted = items.words[item]
                    start = max(0, place - len(wanted))
                    window = words[start:place + PASSAGE + len(wanted)]
                    if np.isin(wanted, window).mean() < REWORDED:
                        continue
                    common = common_words(wanted, window)
                    answer = common[len(common) - items.answers[item]:] if items.answers[item] else common
                    share, answered = float(common.mean()), float(answer.mean())
                    if share >= COPIED or share >= REWORDED and answered >= ANSWERED:
                        best[item] = max(best.get(item, (0.0,)), (share, answered, -start))
                out += [(k, item, -found[2], found[0], found[1]) for item, found in best.items()]
            if out:
                rows, item, start, share, answered = zip(*out)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(item, pa.int64()), pa.array(start, pa.int64()),
                                                  pa.array(share), pa.array(answered)], ["id", "item", "word", "share", "answer_share"])

    return texts.mapInArrow(check, f"id {kind}, item long, word long, share double, answer_share double")


def contaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", answer: str | None = None) -> DataFrame:
    """Documents that contain benchmark items: ``id``, ``item_id``, ``word``, ``share`` and ``answer_share``.

    ``word`` is about where the item starts, ``share`` how many of its words
    the document has in order. Items with fewer than eight words are found
    where all their words stand side by side; those with fewer than four, or
    without a text, are not looked for. Null and empty documents contain
    nothing, very long ones are searched to their end. A row that repeats a
    document's id is searched like any other. Items are taken in blocks, each
    searched for in all documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    asked = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"),
                             (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer"))
    out = spark.createDataFrame([], rows.select("id").schema.add("item_id", asked.schema["item_id"].dataType)
                                .add("word", "long").add("share", "double").add("answer_share", "double"))
    blocks = max(1, -(-asked.count() // ITEMS))
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        named = lambda ids: F.broadcast(spark.createDataFrame(list(enumerate(ids)), asked.select(F.lit(0).cast("long").alias("item"), "item_id").schema))
        items = Items.read(*([r[k] for r in part] for k in range(3)))
        if items and len(items.terms):
            found = find_items(rows, items).join(named(items.ids), "item")
            out = out.unionByName(found.select("id", "item_id", "word", "share", "answer_share"))
        short = [(r["item_id"], words) for r in part if (words := short_item(r["text"], r["answer"])) is not None]
        if short:
            found = find_short_items(rows, [words for _, words in short]).join(named([id for id, _ in short]), "item")
            out = out.unionByName(found.select("id", "item_id", "word", F.lit(1.0).alias("share"), F.lit(1.0).alias("answer_share")))
    return out.distinct().withColumnRenamed("id", id)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; those that share an id with one that does are kept."""
    numbered = write_numbered(docs, work_path(docs.sparkSession, "decontamination"))
    found = contaminated(numbered, benchmark, "number", f"row.{text}").select("number").distinct()
    found = write_table(found, work_path(docs.sparkSession, "decontamination"))
    return numbered.join(found, "number", "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return contaminated(read_table(spark, folder, "documents"), benchmark)
