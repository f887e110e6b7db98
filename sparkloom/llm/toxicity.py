"""Toxicity scores from a character n-gram classifier with naive Bayes scaled features.

A feature is the presence of a hashed character n-gram in a text. Its value is the n-gram's
naive Bayes log-count ratio between the classes, and a logistic regression on these scaled
features gives the final weights. Only n-grams whose ratio stands out of sampling noise take
part, so that chance n-grams of very long texts don't add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.chargrams import gram_buckets, text_blocks
from sparkloom.session import checkpoint_dir, ship_package

GRAMS = (3, 4, 5)
BUCKET_BITS = 20
#: Most labelled rows that a fit reads, and most n-grams that it keeps.
TRAINING_ROWS = 20_000
FEATURES = 20_000
#: An n-gram takes part when it is in so many training texts, and when its share of texts of
#: the second class lies so many standard deviations from what chance gives.
LEAST_TEXTS = 5
LEAST_SIGNIFICANCE = 5.0
SMOOTHING = 1.0
REGULARISATION = 0.001


@dataclass
class ToxicityModel:
    """Weight of each n-gram bucket (0 for those not in use) and the intercept."""

    weights: np.ndarray
    intercept: float


def _present(codes: np.ndarray, bounds: np.ndarray, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """``(document, bucket)`` of each distinct n-gram bucket in each document, in order."""
    keys = []
    for bucket, inside in gram_buckets(codes, bounds, GRAMS, BUCKET_BITS):
        at = np.flatnonzero(inside if wanted is None else inside & wanted[bucket])
        doc = np.searchsorted(bounds, at, "right") - 1
        keys.append(doc << BUCKET_BITS | bucket[at])
    found = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return found >> BUCKET_BITS, found & ((1 << BUCKET_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        label = batch["label"].to_numpy()
        for lo, hi, codes, bounds in text_blocks(batch["text"]):
            doc, bucket = _present(codes, bounds, None)
            for c in (0, 1):
                totals[c] += np.bincount(bucket[label[lo:hi][doc] == c], minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(totals.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0, used]), pa.array(totals[1, used])],
                                     ["bucket", "n0", "n1"])


def _features(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = shared.value
        wanted = np.zeros(1 << BUCKET_BITS, bool)
        wanted[chosen] = True
        for batch in batches:
            for lo, hi, codes, bounds in text_blocks(batch["text"]):
                doc, bucket = _present(codes, bounds, wanted)
                cuts = np.searchsorted(doc, np.arange(hi - lo + 1)).astype(np.int32)
                items = pa.array(np.searchsorted(chosen, bucket).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(lo, hi - lo), pa.ListArray.from_arrays(pa.array(cuts), items)],
                    ["label", "items"])
    return run


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on rows with label 0 or 1; rows with any other label are left out.

    ``labelled`` should hold no more than ``TRAINING_ROWS`` rows or so. With one class only,
    or without rows, the model gives every text that class's smoothed share.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).checkpoint()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    empty = ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    if len(sizes) < 2:
        return empty

    counts = rows.mapInArrow(_count, "bucket long, n0 long, n1 long").groupBy("bucket").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).checkpoint()
    total = counts.agg(F.sum(F.col("n0") + SMOOTHING), F.sum(F.col("n1") + SMOOTHING)).first()
    smooth = lambda c: F.col(c) + F.lit(SMOOTHING)
    ratio = F.log(smooth("n1") / total[1]) - F.log(smooth("n0") / total[0])
    share = total[1] / (total[0] + total[1])
    texts = F.col("n0") + F.col("n1")
    size = F.abs(F.col("n1") - texts * share) / F.sqrt(texts * share * (1 - share))
    best = (counts.where(texts >= LEAST_TEXTS).select("bucket", ratio.alias("ratio"), size.alias("size"))
            .where(F.col("size") >= LEAST_SIGNIFICANCE).orderBy(F.desc("size"), "bucket").limit(FEATURES).toArrow())
    if not len(best):
        return empty
    order = np.argsort(best["bucket"].to_numpy())
    chosen, ratios = best["bucket"].to_numpy()[order], best["ratio"].to_numpy()[order]

    scaled = F.udf(lambda items: Vectors.sparse(len(ratios), items, ratios[items]) if items
                   else Vectors.sparse(len(ratios), [], []), VectorUDT())
    matrix = (rows.mapInArrow(_features(spark.sparkContext.broadcast(chosen)), "label int, items array<int>")
              .select(F.col("label").cast("double"), scaled("items").alias("features")).checkpoint())
    model = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=40).fit(matrix)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[chosen] = model.coefficients.toArray() * ratios
    return ToxicityModel(weights, float(model.intercept))


def _scorer(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        wanted = model.weights != 0
        for batch in batches:
            scores = np.empty(len(batch))
            for lo, hi, codes, bounds in text_blocks(batch["text"]):
                doc, bucket = _present(codes, bounds, wanted)
                total = np.bincount(doc, model.weights[bucket], hi - lo) + model.intercept
                scores[lo:hi] = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores)], ["id", "score"])
    return run


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: how likely the text is toxic, from 0 to 1.

    Null and empty texts hold no n-grams and get the score of the intercept alone. Repeated
    ids are scored row by row.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_scorer(shared), f"id {docs.schema[id_col].dataType.simpleString()}, score double")
            .withColumnRenamed("id", id_col))
