"""Texts of Arrow batches as flat byte arrays, cut into words with NumPy.

The operators of this package that run Python on the executors share these
helpers. A batch is walked in blocks of about a megabyte, so memory follows
the block and the longest single text, not the batch. Words, their hashes
and the hashes of word runs are computed for a whole block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_KEYS = _rng.integers(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_KEYS = _BYTE_KEYS.copy()
_FOLDED_KEYS[65:91] = _BYTE_KEYS[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_RUN_KEYS = _rng.integers(1, 2**63 - 1, 64, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)

# Words are runs of bytes other than space and the ASCII controls tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
# Runs of ASCII letters, digits and bytes of characters beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    LETTERS[_low:_high] = True

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = max(size, BLOCK_BYTES + 1)
        with np.errstate(over="ignore"):
            for k, base in enumerate((_BASE, _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can serve as a hash."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))


@dataclass
class Block:
    """Neighbouring rows of a batch: ``data[bounds[i]:bounds[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a block in order; those of its row i are ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Walk a string column in blocks; a null counts as an empty text."""
    column = column.cast(pa.string()) if pa.types.is_null(column.type) else column
    column = column.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hashes of spans of bytes; equal bytes have equal hashes wherever they lie."""
    power, inverse = _power_tables(len(data) + 1)
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_FOLDED_KEYS if fold else _BYTE_KEYS)[data] * power[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * inverse[starts])


def find_words(block: Block, word_bytes: np.ndarray = NOT_SPACE, fold: bool = False,
               prefix: int | None = None) -> Words:
    """Words of a block and their hashes; no word spans two texts.

    ``fold`` hashes A to Z like a to z. ``prefix`` hashes only so many first
    bytes of each word. Equal words have equal hashes in every task.
    """
    data, bounds = block.data, block.bounds
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    stops = ends if prefix is None else np.minimum(ends, starts + prefix)
    hashes = span_hashes(data, starts, stops, fold)
    return Words(starts, ends, np.searchsorted(starts, bounds), hashes)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words, by the position of its first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        total = hashes[:count] * _RUN_KEYS[0]
        for k in range(1, width):
            total = total + hashes[k:k + count] * _RUN_KEYS[k]
    return mixed(total)


def runs_of_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each key of a stream that is sorted by ``keys``, across batch borders.

    Holds the rows of one key at a time, so callers bound the size of a key.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for values in columns:
            change[1:] |= values[1:] != values[:-1]
        first = tuple(values[0] for values in columns)
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if start and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
        last = tuple(values[-1] for values in columns)
    if held:
        yield pa.Table.from_batches(held)
