"""Which shingles occur in several documents, as a bit array of fixed size.

Most shingles of a corpus stand in one document only, and such a shingle can't connect two.
Every task sends four bytes for each shingle, in packed buckets; a bucket marks the ones that
it met more than once. The marks fit a bit array that doesn't grow with the corpus, so every
task can have all of it. A shingle of several documents is always marked. One that stands
alone may share its bit with another and be marked too, which costs time and changes no result;
the larger the corpus, the more often that happens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sparkloom.llm import wordblocks as wb

BITS = 1 << 27
BUCKET_SHINGLES = 2_000_000
FLUSH_SHINGLES = 1_000_000

_U = np.uint64


@dataclass
class Marks:
    """A bit array in which a shingle's bucket chooses the part and its first bits the place."""

    flags: np.ndarray
    buckets: int

    def __contains__(self, value: int) -> bool:
        return bool(self.of(np.array([value], _U))[0])

    def of(self, values: np.ndarray) -> np.ndarray:
        """For each shingle, whether it is marked."""
        cell = (values & _U(self.buckets - 1)) * _U(BITS // self.buckets) + place(values >> _U(32), self.buckets)
        return (self.flags[cell >> _U(3)] >> (cell & _U(7)).astype(np.uint8)) & np.uint8(1) != 0


def place(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bit within its bucket's part for each 32-bit key."""
    return keys.astype(_U) * _U(BITS // buckets) >> _U(32)


def bucket_count(shingles: int) -> int:
    """A power of two, so that a bucket has about ``BUCKET_SHINGLES``."""
    return min(BITS // 64, 1 << max(3, math.ceil(math.log2(max(1, shingles / BUCKET_SHINGLES)))))


def _sender(k: int, buckets: int):
    low = int(math.log2(buckets))

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        held.clear()
        keys.sort()
        # Two of a kind tell as much as a thousand.
        keys = keys[np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]
        bucket = (keys >> _U(32)).astype(np.int64)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(keys)]])
        short = keys.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts[:-1]]),
             pa.array([short[lo:hi].tobytes() for lo, hi in zip(cuts[:-1], cuts[1:])], pa.binary())], ["bucket", "keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, _, data, offsets in wb.blocks(batch.column(0)):
                values, _ = wb.distinct(*wb.shingles(wb.words(data, offsets), k))
                if len(values):
                    held.append((values & _U((1 << low) - 1)) << _U(32) | values >> _U(32))
                if sum(map(len, held)) >= FLUSH_SHINGLES:
                    yield packed(held)
        if held:
            yield packed(held)
    return run


def _marker(buckets: int):
    def mark(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["keys"]])
        keys.sort()
        flags = np.zeros(BITS // buckets, bool)
        flags[place(keys[1:][keys[1:] == keys[:-1]], buckets).astype(np.int64)] = True
        return pa.table({"bucket": table["bucket"][:1], "flags": pa.array([np.packbits(flags, bitorder="little").tobytes()])})
    return mark


def repeated_shingles(docs: DataFrame, k: int, shingles: int) -> Broadcast:
    """Marks of the ``k``-word shingles that several rows of ``docs`` (column ``text``) have.

    ``shingles`` is about how many there are in all. The driver receives the bit array only.
    Destroy the marks once the tables made with them are written.
    """
    buckets = bucket_count(shingles)
    parts = (docs.select("text").mapInArrow(_sender(k, buckets), "bucket long, keys binary")
             .groupBy("bucket").applyInArrow(_marker(buckets), "bucket long, flags binary").toArrow())
    flags = np.zeros((buckets, BITS // buckets // 8), np.uint8)
    for bucket, part in zip(parts["bucket"].to_pylist(), parts["flags"]):
        flags[bucket] = np.frombuffer(part.as_buffer(), np.uint8)
    return docs.sparkSession.sparkContext.broadcast(Marks(flags.reshape(-1), buckets))
