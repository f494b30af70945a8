"""A minimal perfect hash over 64-bit keys, with a fingerprint per key.

Level by level, every key left is hashed to one bit of an array about one
and a half times as long as there are keys. Bits hit by exactly one key are
set and settle that key; the others go on to the next level. The number of
set bits before a key's bit is its slot, so n keys fill slots 0 to n − 1 and
a look-up takes a few steps whatever n is.
"""

from __future__ import annotations

import io

import numpy as np

from sparkfit.llm.text_batches import mixed

SPREAD = 1.5
MISSING = -1


def _level_hash(keys: np.ndarray, level: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mixed(keys + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_level_hash(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class KeyIndex:
    """Maps keys to the records stored under them.

    Records keep their order of arrival; several may share a key.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray, firsts: np.ndarray, records: np.ndarray):
        self.sizes, self.bits, self.prints, self.firsts, self.records = sizes, bits, prints, firsts, records
        self.bases = np.concatenate([[0], np.cumsum(sizes)])
        self.ranks = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        keys = keys.astype(np.int64).view(np.uint64)
        left, levels = np.unique(keys), []
        while len(left):
            size = max(8, int(SPREAD * len(left)))
            places = (_level_hash(left, len(levels)) % np.uint64(size)).astype(np.int64)
            hits = np.bincount(places, minlength=size)
            levels.append(hits == 1)
            left = left[hits[places] != 1]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        index = cls(np.array([len(b) for b in levels], np.int64), bits, np.zeros(int(bits.sum()), np.uint32),
                    np.zeros(1, np.int64), np.zeros(0, np.int64))
        slots = index._slots(keys)
        index.prints[slots] = fingerprints(keys)
        index.records = np.argsort(slots, kind="stable")
        index.firsts = np.searchsorted(slots[index.records], np.arange(len(index.prints) + 1))
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), MISSING, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (base, size) in enumerate(zip(self.bases, self.sizes)):
            places = base + (_level_hash(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[places]
            slots[left[hit]] = self.ranks[places[hit]]
            left = left[~hit]
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``keys`` and record numbers of all records stored under them."""
        keys = keys.astype(np.int64).view(np.uint64)
        slots = self._slots(keys)
        known = np.flatnonzero(slots != MISSING)
        known = known[self.prints[slots[known]] == fingerprints(keys[known])]
        first, counts = self.firsts[slots[known]], np.diff(self.firsts)[slots[known]]
        shift = np.repeat(first - np.concatenate([[0], np.cumsum(counts)])[:-1], counts)
        return np.repeat(known, counts), self.records[shift + np.arange(len(shift))]

    def arrays(self) -> dict[str, np.ndarray]:
        return {"sizes": self.sizes, "bits": np.packbits(self.bits), "prints": self.prints, "firsts": self.firsts,
                "records": self.records}

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> KeyIndex:
        bits = np.unpackbits(arrays["bits"], count=int(arrays["sizes"].sum())).astype(bool)
        return cls(arrays["sizes"], bits, arrays["prints"], arrays["firsts"], arrays["records"])


def to_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def from_bytes(content: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(content), allow_pickle=False) as file:
        return {name: file[name] for name in file.files}
