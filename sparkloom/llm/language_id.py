"""Language identification by nearest centroid over character n-grams.

A text is a vector of hashed one- to three-character n-gram counts, damped by a logarithm,
weighted by inverse document frequency and normalised. Each language has several centroids
from spherical k-means, since its texts come in kinds (prose, shouting, lists). A text gets
the language of the centroid of greatest cosine; when even that one is farther away than
nearly all training texts were by a margin, the text is rejected. The few n-grams of a short
text can't come as near, so it may lie farther away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.chargrams import gram_buckets, text_blocks
from sparkloom.llm.selection import measured
from sparkloom.session import checkpoint_dir, ship_package

GRAMS = (1, 2, 3)
BUCKET_BITS = 12
UNKNOWN = "und"
#: Expected number of training texts for a language that has at least so many.
TEXTS_PER_LANGUAGE = 1000
CENTROIDS = 4
ROUNDS = 12
#: A text is rejected below this part of the cosine that all but some training texts reach.
REJECT_MARGIN = 0.5
#: Per cent of the training texts, junk among them, that don't count for that.
OUTLIERS = 1
#: Characters from which on a text is judged by the full limit; below, by the root of its share of them.
FULL_CHARS = 200

_LIKE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; signs like a raised two or a half, which the pattern also finds, are none."""
    return any(m[0].isalpha() for m in _LIKE_LETTER.finditer(text or ""))


@dataclass
class LanguageModel:
    """Centroids (one row each) with their languages, n-gram weights and the cosine nearly all training texts reach."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray


def _letters(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text with each run of ASCII characters other than letters as one space."""
    plain = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    keep = np.ones(len(plain), bool)
    keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    return plain[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _vectors(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``1 + ln(count)`` of each n-gram bucket, or 0, for each document of a block."""
    codes, bounds = _letters(codes, bounds)
    rows, width = len(bounds) - 1, 1 << BUCKET_BITS
    counts = np.zeros(rows * width, np.int64)
    base = np.repeat(np.arange(rows, dtype=np.int32) << BUCKET_BITS, np.diff(bounds))
    for bucket, inside in gram_buckets(codes, bounds, GRAMS, BUCKET_BITS):
        counts += np.bincount((base[: len(bucket)] + bucket)[inside], minlength=rows * width)
    counts = counts.astype(np.float32)
    seen = counts > 0
    counts[seen] = 1 + np.log(counts[seen])
    return counts.reshape(rows, width)


def _weighted(vectors: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = vectors * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, seen = 0, np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for lo, hi, codes, bounds in text_blocks(batch["text"], 1 << 18):
            texts += hi - lo
            seen += (_vectors(codes, bounds) > 0).sum(0)
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], texts))],
                                     ["bucket", "n"])


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means; each new start is the text least like those before it."""
    starts = [int(np.argmax(vectors @ vectors.sum(0)))]
    near = vectors @ vectors[starts[0]]
    while len(starts) < min(clusters, len(vectors)):
        starts.append(int(np.argmin(near)))
        near = np.maximum(near, vectors @ vectors[starts[-1]])
    centroids = vectors[starts]
    for _ in range(ROUNDS):
        own = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[own == c].sum(0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def _centroids(idf: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        texts = table.sort_by("order")["text"].combine_chunks()
        vectors = np.concatenate([_weighted(_vectors(codes, bounds), idf)
                                  for _, _, codes, bounds in text_blocks(texts, 1 << 18)])
        found = _cluster(vectors, CENTROIDS)
        least = float(np.percentile((vectors @ found.T).max(1), OUTLIERS))
        return pa.table({"lang": [table["lang"][0].as_py()] * len(found), "least": [least] * len(found),
                         "centroid": [c.astype(np.float32).tobytes() for c in found]})
    return run


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn centroids from a sample of about ``per_language`` texts of each language.

    The sample goes by a hash of the id. Rows without a language, a text or a letter in it
    teach nothing. Without any such row the model rejects every text.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("order"))
    share = measured(labelled.groupBy(F.col(lang_col).alias("lang"))
                     .agg((F.lit(float(per_language)) / F.count("*")).alias("share")))
    chance = F.pmod("order", F.lit(1 << 20)) / float(1 << 20)
    sample = rows.join(share, "lang").where(chance < F.col("share")).select("lang", "text", "order").checkpoint()

    seen = sample.mapInArrow(_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = seen["bucket"].to_numpy(), seen["n"].to_numpy()
    df = np.zeros(1 << BUCKET_BITS)
    df[bucket[bucket >= 0]] = n[bucket >= 0]
    texts = n[bucket < 0].sum()
    idf = (np.log((1 + texts) / (1 + df)) + 0.1).astype(np.float32)
    found = (sample.groupBy("lang").applyInArrow(_centroids(idf), "lang string, least double, centroid binary")
             .orderBy("lang", "centroid").toArrow().to_pylist())
    width = 1 << BUCKET_BITS
    centroids = np.frombuffer(b"".join(r["centroid"] for r in found), np.float32).reshape(-1, width)
    return LanguageModel([r["lang"] for r in found], centroids, idf, np.array([r["least"] for r in found]))


def nearest(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, cosine and acceptance of each text of a column."""
    best, cosine, part = np.full(len(column), -1), np.zeros(len(column)), np.ones(len(column))
    if len(model.languages):
        for lo, hi, codes, bounds in text_blocks(column, 1 << 18):
            near = _weighted(_vectors(codes, bounds), model.idf) @ model.centroids.T
            best[lo:hi], cosine[lo:hi] = near.argmax(1), near.max(1)
            part[lo:hi] = np.sqrt(np.minimum(1, np.diff(bounds) / FULL_CHARS))
        best[[not has_letter(t) for t in column.to_pylist()]] = -1
    known = best >= 0
    cosine = np.where(known, np.clip(cosine, 0, 1), 0.0).astype(float)
    names = np.array([*model.languages, UNKNOWN], object)[best]
    return names, cosine, known & (cosine >= REJECT_MARGIN * part * np.append(model.least, 0)[best])


def _predictor(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, cosine, kept = nearest(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(cosine), pa.array(kept)],
                                             ["id", "lang_pred", "score", "accepted"])
    return run


def _keeper(shared, text_at: int, lang_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _, kept = nearest(shared.value, batch.column(text_at))
            columns = batch.columns
            columns[lang_at] = pa.array(names, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(kept))
    return run


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row, from its whole text.

    ``score`` is the cosine to the nearest centroid and ``accepted`` false for texts too far
    from all of them. A text that is null or has no letter is ``und`` with score 0, and not
    accepted. Equal cosines go to the first language in order.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_predictor(shared), f"id {kind}, lang_pred string, score double, accepted boolean")
            .withColumnRenamed("id", id_col))


def identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is accepted, with the language found in ``lang_col``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_keeper(shared, docs.columns.index(text_col), docs.columns.index(lang_col)), docs.schema)
