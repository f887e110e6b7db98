"""Words, shingles and per-document sets as NumPy arrays over Arrow string columns.

A *block* is a run of documents whose UTF-8 bytes lie in one buffer. Words are maximal
runs of bytes outside ``[\\x20\\x09-\\x0D]``; their 64-bit hashes ignore the case of A-Z.
All functions work on whole texts. Working memory follows the block, not the table, and
for the byte-wise steps a segment of a quarter of a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 18

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit (splitmix64's finisher)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U) * _ODD)
    values[65:91] = values[97:123]
    return values


_VALUE = _byte_values()
_BASE = 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    size = max(SEGMENT_BYTES * 2, 1 << int(n).bit_length())
    if size not in _powers:
        inverse = pow(_BASE, -1, 1 << 64)
        ahead, back = (np.cumprod(np.concatenate([[_U(1)], np.full(size, b, _U)]), dtype=_U)
                       for b in (_BASE, inverse))
        _powers.clear()
        _powers[size] = ahead, back
    return _powers[size]


@dataclass
class Words:
    """Words of a block: hashes, byte positions, and ``first[d]:first[d + 1]`` per document."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def per_doc(self) -> np.ndarray:
        return np.diff(self.first)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's start in them, plus the end; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into ``(first row, end row, bytes, offsets)`` of about ``most`` bytes.

    A row is never split; a longer text is a block of its own.
    """
    data, at = string_bytes(column)
    lo, n = 0, len(at) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, "right")) - 1)
        yield lo, hi, data[at[lo]: at[hi]], at[lo: hi + 1] - at[lo]
        lo = hi


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of a block."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, _U), none, none, np.zeros(len(offsets), np.int64))
    space = _IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = edge[:n].copy()
    before[1:] |= space[:-1]
    after = edge[1:].copy()
    after[:-1] |= space[1:]
    after[-1] = True
    np.logical_not(space, out=space)
    starts = np.flatnonzero(before & space)
    ends = np.flatnonzero(after & space) + 1
    first = np.searchsorted(starts, offsets).astype(np.int64)
    hashes = np.empty(len(starts), _U)
    lo = 0
    while lo < len(starts):
        base = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES, "right")))
        part = data[base: ends[hi - 1]]
        ahead, back = _power_tables(len(part))
        total = np.empty(len(part) + 1, _U)
        total[0] = 0
        np.cumsum(_VALUE[part] * ahead[: len(part)], out=total[1:])
        s, e = starts[lo:hi] - base, ends[lo:hi] - base
        hashes[lo:hi] = (total[e] - total[s]) * back[s]
        lo = hi
    return Words(mix(hashes), starts, ends, first)


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and their bounds per document.

    A document of one to ``k - 1`` words gives its whole sequence as one; one without
    words gives none.
    """
    h, first = found.hashes, found.first
    count = np.diff(first)
    kept = np.where(count >= k, count - k + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(kept)])
    if not len(h):
        return np.zeros(0, _U), bounds
    padded = np.concatenate([h, np.zeros(k, _U)])
    runs = np.zeros(len(h), _U)
    for j in range(k):
        runs = runs * _ODD + padded[j: j + len(h)]
    source = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], kept)
    out = mix(runs[source])
    for d in np.flatnonzero((count > 0) & (count < k)):
        total = int(count[d])
        for x in h[first[d]: first[d + 1]].tolist():
            total = (total * int(_ODD) + x) % (1 << 64)
        out[bounds[d]] = mix(np.array([total], _U))[0]
    return out, bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values per document, with new bounds."""
    values = values.copy()
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[lo:hi].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each document's values, wrapping for unsigned integers."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the document that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


class Packer:
    """Collects arrays for numbered buckets and hands them on as one row for each bucket.

    The number of buckets is a power of two; a value goes by the last bits of its key.
    """

    def __init__(self, buckets: int, *kinds):
        self.mask, self.kinds, self.parts, self.held = _U(buckets - 1), kinds, [], 0

    def add(self, keys: np.ndarray, *arrays: np.ndarray) -> None:
        self.parts.append(((keys & self.mask).astype(np.uint32), *(x.astype(k) for x, k in zip(arrays, self.kinds))))
        self.held += len(keys)

    def flush(self, names: list[str]) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        bucket, *arrays = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
        columns = [pa.array(bucket[cuts[:-1]].astype(np.int64))]
        for x in arrays:
            x = x[order]
            columns.append(pa.array([x[lo:hi].tobytes() for lo, hi in zip(cuts[:-1], cuts[1:])], pa.binary()))
        self.parts, self.held = [], 0
        yield pa.RecordBatch.from_arrays(columns, names)
