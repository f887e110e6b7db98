"""Prepares a corpus of documents for training: five stages from raw texts to packed batches.

``STAGES`` names them in order. Each takes ``(spark, docs, data_dir)``; all but the last
return documents with the columns they came with. :func:`run` writes every stage's result
under the session's output folder and reads it again, so that a stage can be inspected and
lost executors never send the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm import chunk_recipes, language_id, length_buckets, ngram_join, passage_chains
from sparkloom.llm.selection import without_ids
from sparkloom.session import run_dir
from sparkloom.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets each document's language; texts without letters or unlike any language go."""
    return language_id.identified(docs, language_id.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first of all documents that are equal but for white space."""
    return chunk_recipes.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return without_ids(docs, ngram_join.jaccard_components(docs).where("component_id != doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long passages that an earlier document has, and counts the characters anew."""
    cut = passage_chains.without_passages(docs, passage_chains.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deals the documents to padded batches of similar lengths."""
    return length_buckets.pack(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
