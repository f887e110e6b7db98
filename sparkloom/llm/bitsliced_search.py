"""Exact top-k inner products with a bit-sliced index.

Vector components are quantised to integers. The index keeps blocks of rows; for each
attribute and each binary digit it has one bitmap over the rows of the block. A query adds
the slices of all attributes, weighted by its own integers, with carry-save bitmap
arithmetic: three bitmaps of one weight become a sum and a carry. The result is the score
of every row of the block, again as bit slices.

The best rows are read from the most significant slice downward: while more than k rows
remain possible, those without the slice's bit are dropped. What is left at the end are
ties; their ids decide. Every query meets every row, so the answer is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkloom.session import checkpoint_dir, ship_package

SCALE = 256
BLOCK_ROWS = 16_384
QUERY_ROWS = 128

_U = np.uint64


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component, computed on doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)


def slices(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps ``[attribute, digit, word]`` of ``values - low`` and ``low``, for rows x attributes."""
    low = int(values.min())
    digits = max(1, (int(values.max()) - low).bit_length())
    shifted = (values - low).T.astype(_U)
    pad = -len(values) % 64
    bits = ((shifted[:, None, :] >> np.arange(digits, dtype=_U)[None, :, None]) & _U(1)).astype(np.uint8)
    bits = np.pad(bits, ((0, 0), (0, 0), (0, pad)))
    return np.ascontiguousarray(np.packbits(bits, axis=2, bitorder="little")).view(_U), low


def add_slices(weights: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Bit slices of ``sum(weights[a] * value[a])`` for all rows; weights are not negative."""
    attributes, digits, words = index.shape
    top = int(weights.max()).bit_length()
    columns: list[list[np.ndarray]] = [[] for _ in range(top + digits + 1)]
    for b in range(top):
        chosen = index[(weights >> b) & 1 == 1]
        for d in range(digits if len(chosen) else 0):
            columns[b + d].append(chosen[:, d])
    out = []
    place = 0
    while place < len(columns):
        held = [x for x in columns[place] if len(x)]
        if not held:
            out.append(np.zeros(words, _U))
            place += 1
            continue
        stack = np.concatenate(held) if len(held) > 1 else held[0]
        if place + 1 == len(columns) and len(stack) > 1:
            columns.append([])
        while len(stack) > 2:
            third = len(stack) // 3
            a, b, c = stack[:third], stack[third: 2 * third], stack[2 * third: 3 * third]
            half = a ^ b
            columns[place + 1].append((a & b) | (half & c))
            half ^= c
            stack = np.concatenate([half, stack[3 * third:]]) if len(stack) > 3 * third else half
        if len(stack) == 2:
            columns[place + 1].append((stack[0] & stack[1])[None])
            stack = (stack[0] ^ stack[1])[None]
        out.append(stack[0])
        place += 1
    return np.stack(out)


def top_rows(sums: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` greatest sums among the allowed rows; ties to the first rows."""
    sure, open_rows = np.zeros_like(allowed), allowed
    need = k
    for digit in sums[::-1]:
        ones = open_rows & digit
        count = int(np.bitwise_count(ones).sum())
        if count > need:
            open_rows = ones
        else:
            sure |= ones
            open_rows = open_rows & ~digit
            need -= count
            if not need:
                break
    rows = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    return np.concatenate([rows(sure), rows(open_rows)[:need]])


def _index_block(table: pa.Table) -> pa.Table:
    """One row that holds a block's index: its ids in order, and its slices."""
    table = table.sort_by("id")
    values = np.stack(table["v"].to_numpy())
    bits, low = slices(values)
    return pa.table({"block": table["block"][:1], "ids": [table["id"].to_numpy().tobytes()], "bits": [bits.tobytes()],
                     "low": [low], "digits": [bits.shape[1]], "width": [values.shape[1]]})


INDEX_SCHEMA = "block long, ids binary, bits binary, low long, digits long, width long"


def _search(k: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        asked = np.stack(queries["v"].to_numpy()) if len(queries) else np.zeros((0, 0), np.int64)
        names = queries["id"].to_numpy()
        for row in index.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            bits = np.frombuffer(row["bits"], _U).reshape(row["width"], row["digits"], -1)
            full = np.packbits(np.pad(np.ones(len(ids), np.uint8), (0, -len(ids) % 64)), bitorder="little").view(_U)
            inverse = ~bits  # digits of the greatest value less the value, for negative weights
            for name, q in zip(names, asked):
                sums = add_slices(np.abs(q), np.where((q < 0)[:, None, None], inverse, bits))
                own = np.flatnonzero(ids == name)
                allowed = full.copy()
                for r in own.tolist():
                    allowed[r // 64] &= ~(_U(1) << _U(r % 64))
                best = top_rows(sums, allowed, k)
                score = np.zeros(len(best), np.int64)
                for place, digit in enumerate(sums):
                    score += ((digit[best // 64] >> (best % 64).astype(_U)) & _U(1)).astype(np.int64) << place
                score += int(row["low"]) * int(q.sum()) + int(q[q < 0].sum()) * ((1 << row["digits"]) - 1)
                found.append(pd.DataFrame({"query_id": name, "vec_id": ids[best], "score": score}))
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return pa.Table.from_pandas(pd.concat(found) if found else none, preserve_index=False)
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of greatest inner product per query.

    Scores are inner products of the quantised vectors; ties go to the smaller id. A row is
    no answer to a query of its own id. Vectors that are null, empty or hold null or
    non-finite components take no part, on either side; nor do null ids. Vectors of
    different lengths never meet. A query id that occurs more than once is
    asked once, with its smallest vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    clean = lambda df: df.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("v"))
    rows, asked = clean(vectors), clean(queries).groupBy("id").agg(F.min("v").alias("v")).checkpoint()
    widths = {r["width"]: r["count"] for r in rows.groupBy(F.size("v").alias("width")).count().collect()}
    parts = max([1, *(math.ceil(n / BLOCK_ROWS) for n in widths.values())])
    groups = max(1, math.ceil(asked.count() / QUERY_ROWS))

    width = F.size("v").cast("long")
    block = F.pmod(F.xxhash64("id"), F.lit(parts)) + width * parts
    index = rows.withColumn("block", block).groupBy("block").applyInArrow(_index_block, INDEX_SCHEMA)
    index = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = (asked.withColumn("group", F.pmod(F.hash("id"), F.lit(groups)))
             .withColumn("block", F.explode(F.sequence(width * parts, width * parts + parts - 1))))
    found = index.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_col), "score"))
