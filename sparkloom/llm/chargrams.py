"""Hashed character n-grams of whole texts, as NumPy arrays over blocks of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1 << 20

_U = np.uint32


def text_blocks(column: pa.Array, most: int = BLOCK_CHARS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, code points, bounds)`` of lower-cased texts, about ``most`` characters each.

    Null counts as empty. A row is never split; a longer text is a block of its own.
    """
    held: list[str] = []
    size = lo = 0
    texts = column.to_pylist()
    for row, text in enumerate(texts):
        text = (text or "").lower()
        if held and size + len(text) > most:
            yield lo, row, *_codes(held)
            held, size, lo = [], 0, row
        held.append(text)
        size += len(text)
    if held:
        yield lo, len(texts), *_codes(held)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), _U), bounds


def gram_buckets(codes: np.ndarray, bounds: np.ndarray, sizes: tuple[int, ...],
                 bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket of the n-gram at every position, and a mask of those
    positions whose n-gram lies within one document."""
    h = codes * _U(0x9E3779B1)
    inside = np.ones(len(codes), bool)
    ends = bounds[1:]
    for n in range(1, max(sizes) + 1):
        if n > 1:
            h = h[:-1] * _U(0x85EBCA6B) + codes[n - 1:]
            h ^= h >> _U(15)
            gone = ends - n + 1
            inside[gone[gone >= 0]] = False
        if n in sizes and len(h):
            yield ((h * _U(0xC2B2AE35)) >> _U(32 - bits)).astype(np.int32), inside[: len(h)]
        if len(h) <= 1:
            return
