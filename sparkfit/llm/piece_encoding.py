"""Texts to piece ids and back, as the sentencepiece library gives them for pair-merging models.

Of every prefix of a word, the last piece of its encoding is unique. It is a
vocabulary piece that ends there and fits the last piece of the prefix before
it: two pieces fit if merging their joint text gives these two again. So an
automaton finds all pieces that end at each character, a test of neighbours
picks the one that holds, and the ids are then read from the end of the word.

Texts are cut wherever no piece holds the two characters side by side, such as
in front of a space, and each different part is encoded once per process.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.text_batches import Block, text_blocks
from sparkfit.llm.tokenizing import PieceTable
from sparkfit.sources.tables import read_table

SPACE = "▁"

# Ids that are turned into text at once.
DECODED_IDS = 1 << 18

NEVER = float("-inf")


class PieceEncoder:
    """Encodes words with the pieces and scores of a pair-merging model."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        pieces = [library.id_to_piece(i) for i in ids]
        self.bytes_ids = np.zeros(256, np.int32)
        self.ids, self.scores = {}, {}
        self.contents = [b""] * len(pieces)
        for i, piece in enumerate(pieces):
            if library.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes_ids[value], self.contents[i] = i, bytes([value])
            elif not (library.is_control(i) or library.is_unknown(i)):
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.contents[i] = piece.replace(SPACE, " ").encode()
        if library.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE * 2}a{SPACE}" or not all(self.contents[i] for i in self.bytes_ids):
            raise ValueError("the model must keep texts as they are, put a space in front and know all bytes")
        if any(SPACE in p.lstrip(SPACE) or len(p) - len(p.lstrip(SPACE)) > 1 and p.strip(SPACE) for p in self.ids):
            raise ValueError("texts can't be cut into words: a piece reaches over a space")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if piece.strip(SPACE) or piece == SPACE:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Which bytes follow each other, from one character to the next, inside any piece.
        self.joined = np.zeros((256, 256), bool)
        for piece in self.ids:
            for before, after in zip(piece.replace(SPACE, " "), piece.replace(SPACE, " ")[1:]):
                self.joined[before.encode()[-1], after.encode()[0]] = True
        self.edges: dict[str, tuple[list, list] | None] = {}

    def starts(self, block: Block) -> np.ndarray:
        """Where a block can be cut: between characters that no piece holds side by side."""
        cut = (block.data & 0xC0) != 0x80
        cut[1:] &= ~self.joined[block.data[:-1], block.data[1:]]
        cut[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
        return np.flatnonzero(cut)

    def merge(self, text: str, splits: list[tuple[str, str]] | None = None) -> list[str]:
        """Join neighbours, the pair of highest score first and of equal ones the leftmost, until none is a piece.

        ``splits`` receives the joined pairs in order.
        """
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                joint = parts[left] + parts[right]
                if joint in self.scores:
                    heapq.heappush(queue, (-self.scores[joint], left, right, joint))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joint = heapq.heappop(queue)
            # Either part may have been merged since the pair was offered.
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != joint:
                continue
            if splits is not None:
                splits.append((parts[left], parts[right]))
            parts[left], parts[right] = joint, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def grown(self, piece: str) -> tuple[list, list] | None:
        """How the first and the last symbol of a piece grow while it is merged: (symbol, score of its next merge) in order.

        None for pieces that merging never gives.
        """
        if piece not in self.edges:
            splits: list[tuple[str, str]] = []
            found = None
            if len(piece) == 1:
                found = [(piece, NEVER)], [(piece, NEVER)]
            elif self.merge(piece, splits) == [piece]:
                first, last = (self.grown(part)[side][:-1] for side, part in enumerate(splits[-1]))
                score = self.scores[piece]
                found = tuple([*edge, (part, score), (piece, NEVER)] for edge, part in zip((first, last), splits[-1]))
            self.edges[piece] = found
        return self.edges[piece]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging ``left`` + ``right`` gives these two again; nothing in front counts as an empty piece.

        It does unless the symbols that meet at the border join before either grows on.
        """
        after = self.grown(right)
        if after is None or not left:
            return after is not None
        ends, starts = self.grown(left)[1], after[0]
        i = j = 0
        while True:
            (end, end_next), (start, start_next) = ends[i], starts[j]
            joint = self.scores.get(end + start)
            if joint is not None and joint > end_next and joint >= start_next:
                return False
            if end_next == start_next == NEVER:
                return True
            if end_next >= start_next:
                i += 1
            else:
                j += 1

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text of known characters with no space but a first one."""
        lasts = [""] + [None] * len(text)
        for end, piece in self.automaton.iter(text):
            # Shorter pieces that end here come later; only one can fit.
            if lasts[end + 1] is None:
                before = lasts[end + 1 - len(piece)]
                if before is not None and self.fits(before, piece):
                    lasts[end + 1] = piece
        found, end = [], len(text)
        while end:
            found.append(lasts[end])
            end -= len(lasts[end])
        return found[::-1]

    def encode(self, word: str) -> np.ndarray:
        """Ids of a part of a text that has spaces only in front."""
        text = word.lstrip(" ")
        spaces = len(word) - len(text)
        found: list[str] = []
        start = 0
        text = SPACE * (spaces > 0) + text
        for end, character in enumerate(text):
            if character not in self.ids:
                found += self.pieces(text[start:end]) + [character]
                start = end + 1
        found += self.pieces(text[start:])
        if spaces > 1:
            # Spaces join each other only after all words are merged.
            alone = found[0] == SPACE
            found = self.merge(SPACE * (spaces - 1 + alone)) + found[alone:]
        ids: list[int] = []
        for piece in found:
            ids += [self.ids[piece]] if piece in self.ids else self.bytes_ids[list(piece.encode())].tolist()
        return np.array(ids, dtype=np.int32)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> tuple[PieceEncoder, PieceTable]:
    encoder = PieceEncoder(model)
    return encoder, PieceTable(lambda words: [encoder.encode(w) for w in words], "int32", cut=encoder.starts)


def read_model(name: str, folder: str | None = None) -> bytes:
    """A model file, read where the job starts and sent to the tasks; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text: ``id`` and ``ids``, its piece ids without begin or end.

    Nulls and empty texts have no ids. Repeated rows and ids stay as they are;
    other columns are left out, whatever their names. Texts are encoded whole,
    and memory follows the longest one.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = "id " + rows.schema["id"].dataType.simpleString() + ", ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = piece_encoder(model)
        space, nothing = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
        for batch in batches:
            texts = pc.replace_substring(batch.column("text").cast(pa.large_string()).fill_null(""), SPACE, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(space, texts, nothing))
            for block in text_blocks(texts):
                ids, bounds = table.values(block)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.first, block.rows), lists], ["id", "ids"])

    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add ``text``, the text that the piece ids of column ``ids`` stand for; NULL and no ids give an empty text."""
    schema = encoded.withColumn(text, F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = piece_encoder(model)[0].contents
        sizes = np.array([len(c) for c in contents])
        firsts, pool = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(contents), np.uint8)
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False)
            ends, low = np.cumsum(counts), 0
            while low < len(counts):
                high = max(low + 1, int(np.searchsorted(ends, ends[low] - counts[low] + DECODED_IDS, side="right")))
                part = batch.slice(low, high - low)
                flat = part.column(ids).flatten().to_numpy()
                stops = np.concatenate([[0], np.cumsum(sizes[flat])])
                data = pool[np.repeat(firsts[flat] - stops[:-1], sizes[flat]) + np.arange(stops[-1])].tobytes()
                bounds = stops[np.concatenate([[0], np.cumsum(counts[low:high])])].tolist()
                # The encoder put one space in front.
                texts = [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if name == text else part.column(name) for name in schema.names],
                                                 schema.names)
                low = high

    return encoded.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model",
                    model_folder: str | None = None) -> DataFrame:
    """Number of pieces of every document, with digests of its ids and of the text that they give back."""
    content = read_model(model, model_folder)
    encoded = decode_pieces(encode_pieces(read_table(spark, folder, "documents"), content), content)
    digits = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
