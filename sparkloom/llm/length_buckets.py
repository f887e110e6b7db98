"""Packing of documents into padded batches with optimal length buckets.

The lengths of all documents form one histogram. Dynamic programming over it finds the
bucket limits that pad the fewest tokens, where every document is padded to the longest
length of its bucket. Within a bucket, batches take as many documents as a token budget
allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkloom.session import checkpoint_dir

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Lengths beyond this are rounded up by less than one part in 256, which bounds the histogram.
FINE_LENGTHS = 1024
#: Rows that one task numbers at a time.
PART_ROWS = 200_000
WORD = r"[^\x20\x09-\x0D]+"


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """The upper limits of at most ``buckets`` buckets that need the least padding.

    ``lengths`` are distinct and ascending. Equal costs go to the fewest buckets. An empty
    histogram has no limits.
    """
    n = len(lengths)
    if not n:
        return np.zeros(0, np.int64)
    rows = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    best = lengths * rows[1:]
    came_from = [np.zeros(n, np.int64)]
    costs = [best[-1]]
    for _ in range(1, min(buckets, n)):
        step, at = np.empty(n), np.empty(n, np.int64)
        before = np.concatenate([[0.0], best])
        for end in range(n):
            padded = before[: end + 1] + lengths[end] * (rows[end + 1] - rows[: end + 1])
            at[end] = int(np.argmin(padded))
            step[end] = padded[at[end]]
        best = step
        came_from.append(at)
        costs.append(best[-1])
    limits, end = [], n
    for at in reversed(came_from[: int(np.argmin(costs)) + 1]):
        if end:
            limits.append(int(lengths[end - 1]))
            end = int(at[end - 1])
    return np.array(limits[::-1], np.int64)


def _rounded(length: Column) -> Column:
    """The length itself up to ``FINE_LENGTHS``, then rounded up to 9 significant bits."""
    unit = F.when(length <= FINE_LENGTHS, 1.0).otherwise(F.pow(F.lit(2.0), F.floor(F.log2(length)) - 8))
    return (F.ceil(length / unit) * unit).cast("long")


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = None,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``doc_id, n_tokens, bucket_length, batch, slot`` for every row of ``docs``.

    ``n_tokens`` is the number of words, or ``length_col`` where that is given. Each batch
    holds documents of one bucket, and rows times ``bucket_length`` stay within
    ``batch_tokens``; a longer document is a batch of its own. ``batch`` numbers the batches
    from 0 and ``slot`` the rows of a batch. Documents without words (null, empty or blank
    texts) have nothing to train on: they are returned with null batch and slot.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    length = F.col(length_col) if length_col else F.regexp_count(F.col(text_col), F.lit(WORD))
    rows = (docs.select(F.col(id_col).alias("id"), F.greatest(F.lit(0), F.coalesce(length, F.lit(0))).cast("long")
                        .alias("n_tokens"))
            .withColumn("rounded", _rounded(F.col("n_tokens"))).checkpoint())
    histogram = rows.where("n_tokens > 0").groupBy("rounded").count().orderBy("rounded").toArrow()
    counts = histogram["count"].to_numpy()
    limits = best_limits(histogram["rounded"].to_numpy(), counts, buckets)
    if not len(limits):
        none = F.lit(None).cast("long")
        return rows.select(F.col("id").alias(id_col), "n_tokens", none.alias("bucket_length"), none.alias("batch"),
                           none.alias("slot"))

    bucket = F.coalesce(*[F.when(F.col("rounded") <= int(x), F.lit(int(x))) for x in limits]).cast("long")
    parts = int(counts.sum() // PART_ROWS + 1)
    dealt = (rows.withColumn("bucket_length", F.when(F.col("n_tokens") > 0, bucket))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))))
    full = dealt.where("bucket_length is not null")
    per_part = full.groupBy("bucket_length", "part").count()
    ahead = per_part.withColumn("ahead", F.sum("count").over(
        Window.partitionBy("bucket_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    size = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length"))).cast("long")
    per_bucket = (full.groupBy("bucket_length").agg(F.count("*").alias("rows"))
                  .withColumn("size", size).withColumn("batches", F.ceil(F.col("rows") / F.col("size"))))
    first = {r["bucket_length"]: r["batches"] for r in per_bucket.collect()}
    starts, total = {}, 0
    for x in sorted(first):
        starts[x], total = total, total + first[x]
    start = F.coalesce(*[F.when(F.col("bucket_length") == x, F.lit(n)) for x, n in starts.items()])
    place = (F.row_number().over(Window.partitionBy("bucket_length", "part").orderBy("id", "n_tokens")) - 1
             + F.coalesce("ahead", F.lit(0))).cast("long")
    numbered = (full.join(ahead.drop("count"), ["bucket_length", "part"]).withColumn("place", place)
                .select("id", "n_tokens", "bucket_length",
                        (start + F.floor(F.col("place") / size)).cast("long").alias("batch"),
                        (F.col("place") % size).cast("long").alias("slot")))
    none = F.lit(None).cast("long")
    return numbered.unionByName(dealt.where("bucket_length is null").select(
        "id", "n_tokens", "bucket_length", none.alias("batch"), none.alias("slot"))).withColumnRenamed("id", id_col)
