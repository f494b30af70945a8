"""Lossless counters of n-grams in little memory: counting quotient filters.

The ids of an n-gram's words are packed into one number of as few bits as they
need, and a permutation that can be undone scatters these numbers evenly. A
number's first bits name a shard, its next bits (the quotient) a run of that
shard's filter, and the filter stores the full rest. So nothing is lost, each counter
takes a few bytes, and filters of different tasks merge in the order in which they lie.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from sparkfit.llm.text_batches import mixed

_KEYS = [np.uint64(k) for k in (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89)]

# Counts up to this lie in one byte beside the rest of the number, larger ones in a list of their own.
SMALL = 254


@dataclass(frozen=True)
class Packing:
    """N-grams of ``size`` words with ids of ``bits`` bits as two halves of one number."""

    size: int
    bits: int

    @property
    def half(self) -> int:
        return -(-self.size * self.bits // 2)

    @property
    def _mask(self) -> np.uint64:
        return np.uint64((1 << self.half) - 1)

    def pack(self, columns: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scattered halves of the n-grams whose first, second… word ids are the columns."""
        bits, over = np.uint64(self.bits), np.uint64(self.half - self.bits)
        left = right = np.uint64(0)
        for ids in columns:
            ids = ids.astype(np.uint64)
            left, right = (left << bits | right >> over) & self._mask, (right << bits | ids) & self._mask
        for key in _KEYS:
            left, right = right, left ^ (mixed(right ^ key) & self._mask)
        return left, right

    def unpack(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        """The word ids of scattered halves, a column for each place."""
        for key in reversed(_KEYS):
            left, right = right ^ (mixed(left ^ key) & self._mask), left
        bits, over = np.uint64(self.bits), np.uint64(self.half - self.bits)
        columns = []
        for _ in range(self.size):
            columns.append(right & np.uint64((1 << self.bits) - 1))
            left, right = left >> bits, (right >> bits | left << over) & self._mask
        return columns[::-1]


def add_up(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort numbers by their halves and add up the counts of equal ones."""
    if not len(left):
        return left, right, counts
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    firsts = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])])
    return left[firsts], right[firsts], np.add.reduceat(counts[order], firsts)


def _trim(values: np.ndarray, bits: int) -> bytes:
    """The lowest bytes of each value that hold ``bits`` bits."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)]).tobytes()


def _untrim(data: bytes, bits: int, count: int) -> np.ndarray:
    held = np.zeros((count, 8), np.uint8)
    width = -(-bits // 8)
    held[:, :width] = np.frombuffer(data, np.uint8).reshape(count, width)
    return held.view("<u8")[:, 0]


def write_filters(packing: Packing, left: np.ndarray, right: np.ndarray, counts: np.ndarray, shard_bits: int) -> list[dict]:
    """One filter for every shard that has numbers; these must be sorted and distinct."""
    rest_bits = packing.half - shard_bits
    shards = left >> np.uint64(rest_bits)
    cuts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1], True]) if len(left) else []
    filters = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        quotient_bits = min(int(b - a).bit_length(), rest_bits)
        low = rest_bits - quotient_bits
        rest = left[a:b] & np.uint64((1 << rest_bits) - 1)
        runs = np.bincount((rest >> np.uint64(low)).astype(np.int64), minlength=1 << quotient_bits)
        large = np.flatnonzero(counts[a:b] > SMALL)
        filters.append({
            "shard": int(shards[a]), "runs": runs.astype("<u4" if runs.max() > 255 else np.uint8).tobytes(), "quotient_bits": quotient_bits,
            "lefts": _trim(rest & np.uint64((1 << low) - 1), low), "rights": _trim(right[a:b], packing.half),
            "counts": np.minimum(counts[a:b], SMALL + 1).astype(np.uint8).tobytes(), "large": counts[a:b][large].astype("<u8").tobytes()})
    return filters


def read_filter(packing: Packing, stored: dict, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted numbers of a filter with their counts."""
    counts = np.frombuffer(stored["counts"], np.uint8).astype(np.int64)
    counts[counts > SMALL] = np.frombuffer(stored["large"], "<u8")
    quotient_bits, rest_bits = stored["quotient_bits"], packing.half - shard_bits
    runs = np.frombuffer(stored["runs"], np.uint8 if len(stored["runs"]) == 1 << quotient_bits else "<u4")
    low = rest_bits - quotient_bits
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    left = np.uint64(stored["shard"]) << np.uint64(rest_bits) | quotients << np.uint64(low) | _untrim(stored["lefts"], low, len(counts))
    return left, _untrim(stored["rights"], packing.half, len(counts)), counts
