"""The corpus jobs bound to a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Each reads the whole of its table and returns the full result. ``documents`` has ``doc_id``
and ``text``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``, ``embeddings`` has
``vec_id`` and ``embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm import (bitsliced_search, bpe, chunk_recipes, language_id, length_buckets, license_scan, ngram_join,
                           passage_chains, quality_rules, source_mixing, toxicity)
from sparkloom.llm.labelled import in_fold, labelled_sample
from sparkloom.sources.tables import table_path

QUALITY_CUT = 0.7
TOXICITY_CUT = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the ids is held out of training."""
    docs, held_out = _table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 5, 0)
    labels = _table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.fit(labelled_sample(docs, labels, "toxic", toxicity.TRAINING_ROWS))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXICITY_CUT).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.jaccard_components(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return license_scan.license_notices(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a quarter of the ids is held out of training."""
    docs, held_out = _table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 4, 2)
    labels = _table(spark, data_dir, "labels").where(~held_out)
    model = quality_rules.fit(labelled_sample(docs, labels, "quality", quality_rules.TRAINING_ROWS))
    return quality_rules.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded text.

    ``tokenizer_dir`` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = bpe.BpeModel.load(path)
    coded = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return chunk_recipes.exact_copies(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a fifth of the ids is held out of training."""
    docs, held_out = _table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 5, 0)
    found = language_id.predict(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of greatest inner product for every fiftieth vector, against all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return bitsliced_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded training batch that each document goes to."""
    return length_buckets.pack(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that documents share with an earlier document."""
    return passage_chains.repeated_passages(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources with target weights."""
    return source_mixing.mixed_shares(_table(spark, data_dir, "documents"))
