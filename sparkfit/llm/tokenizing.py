"""Whole texts through a tokenizer, with the results of repeated pieces kept.

Most of a corpus consists of words seen before, and a tokenizer gives the
same ids to a word wherever it stands. Texts are therefore cut into pieces
at places where a new token is certain to start, each different piece is
worked out once per Python process, and whole blocks of texts are then put
together from a table of pieces with NumPy.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from sparkfit.llm.text_batches import Block, span_hashes

# Different pieces kept per process. Each takes about 40 bytes, and twice that while the table grows.
KEPT_PIECES = 1 << 21

# The same where the tokenizers library works out the pieces: it is fast enough to do some of them again.
KEPT_ENCODED = 1 << 19


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file, read where the job starts and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def check_cuts(tokenizer_json: str) -> None:
    """Refuse tokenizers whose added tokens could reach over a cut."""
    for token in json.loads(tokenizer_json).get("added_tokens", []):
        if set(" .,\n") & set(token["content"]) or token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(f"texts can't be cut into pieces: added token {token['content']!r} may reach over a cut")


_WORDLIKE = np.zeros(256, dtype=bool)
_WORDLIKE[33:127] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def piece_starts(block: Block) -> np.ndarray:
    """Where tokens are certain to start, whatever stands around them.

    Tokenizers that separate letters, numbers, other signs and white space
    start anew at a space between two characters that are not white space,
    at a full stop or comma behind an ASCII letter, and at an ASCII letter
    behind a single line break. Places next to characters that may be white
    space beyond ASCII are left uncut.
    """
    data, size = block.data, len(block.data)
    around = np.zeros(size + 4, dtype=np.uint8)
    around[3:-1] = data
    before3, before2, before, after = around[:size], around[1:size + 1], around[2:size + 2], around[4:size + 4]
    tail = (before & 0xC0) == 0x80
    solid_before = _WORDLIKE[before] | tail & ((before2 >= 0xC3) & (before2 < 0xE0) | ((before2 & 0xC0) == 0x80) & (before3 >= 0xE4))
    solid_after = _WORDLIKE[after] | (after >= 0xC3) & ((after < 0xE1) | (after > 0xE3))
    cut = (data == 32) & solid_before & solid_after
    cut |= ((data == 44) | (data == 46)) & _LETTER[before]
    cut |= _LETTER[data] & (before == 10) & _WORDLIKE[before2]
    edges = block.bounds[:-1][np.diff(block.bounds) > 0]
    # The bytes next to a text's edge belong to another text: no cut there but the edge itself.
    cut[np.r_[edges, edges[edges + 1 < size] + 1]] = False
    lasts = block.bounds[1:][np.diff(block.bounds) > 0] - 1
    cut[lasts[data[lasts] == 32]] = False
    cut[edges] = True
    return np.flatnonzero(cut)


class HashTable:
    """Entry numbers from 1 on by 64-bit hash, for many hashes at a time; no hash may be 0."""

    def __init__(self, count: int = 1 << 11):
        slots = 1 << max(2 * count - 1, 1).bit_length()
        self.keys, self.entries = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Entry of each hash, 0 where it is new."""
        mask = np.uint64(len(self.keys) - 1)
        slots = (hashes & mask).astype(np.int64)
        seen = self.keys[slots]
        out = np.where(seen == hashes, self.entries[slots], 0)
        left = np.flatnonzero((seen != hashes) & (seen != 0))
        while len(left):
            slots[left] = (slots[left] + 1) & int(mask)
            seen = self.keys[slots[left]]
            hit = seen == hashes[left]
            out[left[hit]] = self.entries[slots[left[hit]]]
            left = left[~hit & (seen != 0)]
        return out

    def place(self, hashes: np.ndarray, entries: np.ndarray) -> None:
        """Add new hashes; at most half of the slots may be in use."""
        mask = len(self.keys) - 1
        slots = (hashes & np.uint64(mask)).astype(np.int64)
        while len(hashes):
            free = np.flatnonzero(self.keys[slots] == 0)
            taken = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[taken]], self.entries[slots[taken]] = hashes[taken], entries[taken]
            left = np.ones(len(hashes), dtype=bool)
            left[taken] = False
            hashes, entries, slots = hashes[left], entries[left], (slots[left] + 1) & mask


class PieceTable:
    """Values of every piece of text seen so far, found by the piece's 64-bit hash.

    ``compute`` maps strings to arrays of values, and ``cut`` tells where the
    pieces of a block start. When the table is full it starts again from
    nothing, so memory stays bounded and results whole.
    """

    def __init__(self, compute: Callable[[list[str]], list[np.ndarray]], dtype: str, kept: int = KEPT_PIECES,
                 cut: Callable[[Block], np.ndarray] = piece_starts):
        self.compute, self.dtype, self.kept, self.cut = compute, np.dtype(dtype), kept, cut
        self.clear()

    def clear(self) -> None:
        self.count, self.used = 1, 0
        self.table = HashTable()
        self.firsts, self.sizes, self.pool = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int32), np.zeros(1 << 12, self.dtype)

    def _add(self, hashes: np.ndarray, values: list[np.ndarray]) -> None:
        sizes = np.array([len(v) for v in values], dtype=np.int32)
        flat = np.concatenate(values)
        count, used = self.count + len(hashes), self.used + len(flat)
        for name, needed in (("firsts", count), ("sizes", count), ("pool", used)):
            held = getattr(self, name)
            if needed > len(held):
                setattr(self, name, np.concatenate([held, np.zeros(max(needed, 3 * len(held) // 2) - len(held), held.dtype)]))
        self.firsts[self.count:count] = self.used + np.cumsum(sizes) - sizes
        self.sizes[self.count:count] = sizes
        self.pool[self.used:used] = flat
        entries = np.arange(self.count, count, dtype=np.int32)
        if 2 * count > len(self.table.keys):
            filled = self.table.keys != 0
            hashes, entries = np.r_[self.table.keys[filled], hashes], np.r_[self.table.entries[filled], entries]
            self.table = HashTable(2 * count)
        self.table.place(hashes, entries)
        self.count, self.used = count, used

    def values(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Values of all texts of a block end to end, and where each text's values start and end."""
        starts = self.cut(block)
        if not len(starts):
            return np.zeros(0, self.dtype), np.zeros(block.rows + 1, np.int64)
        ends = np.append(starts[1:], len(block.data))
        hashes = span_hashes(block.data, starts, ends) | np.uint64(1)
        if self.count > self.kept:
            self.clear()
        entries = self.table.find(hashes)
        missing = np.flatnonzero(entries == 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            data = block.data.tobytes()
            places = missing[first]
            self._add(new, self.compute([data[a:b].decode() for a, b in zip(starts[places].tolist(), ends[places].tolist())]))
            entries[missing] = self.table.find(hashes[missing])
        sizes = self.sizes[entries].astype(np.int64)
        stops = np.concatenate([[0], np.cumsum(sizes)])
        values = self.pool[np.repeat(self.firsts[entries] - stops[:-1], sizes) + np.arange(stops[-1])]
        return values, stops[np.searchsorted(starts, block.bounds)]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> PieceTable:
    """Token ids of texts, as the tokenizers library gives them without added begin or end tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    check_cuts(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    width = id_type(tokenizer.get_vocab_size())
    return PieceTable(lambda pieces: [np.array(e.ids, dtype=width)
                                      for e in tokenizer.encode_batch(pieces, add_special_tokens=False)], width, KEPT_ENCODED)


def id_type(vocabulary_size: int) -> str:
    """Narrowest little-endian type that holds every id."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"
