"""Exact deduplication by content-defined chunk recipes, in DataFrame functions only.

Each text is normalised (runs of white space become one space) and cut into chunks where
its own characters say so, so that equal passages give equal chunks wherever they stand.
A chunk is known by its length and two independent digests; equal chunks get one
identifier, and a document becomes the ordered list of its chunks' identifiers, its
recipe. Documents are copies when their recipes are equal.

Texts are read once and never shuffled: what moves is some tens of bytes for each chunk.
Chunks and recipes that very many documents share are reduced before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.selection import measured
from sparkloom.session import checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends before a word that starts with two letters of these ranges and follows one
#: ending in these letters, a few times in each thousand characters of European prose;
#: without such a place, after 8192 characters.
CHUNK = r"(?s).{64,8192}?[ae][nr] (?=[a-e][a-m])|.{1,8192}"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _chunks(text: Column) -> Column:
    """``(length, digests)`` of each chunk, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)), lambda c: F.struct(
        F.length(c).alias("size"), F.xxhash64(c).alias("quick"), F.unhex(F.sha2(c, 256)).alias("strong")))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest id stays (``keep_id``); ``group_size`` counts
    the rows. Where that id is repeated, one of its rows stays. Null ids sort last. A null
    text equals an empty or absent one but not a blank one, which normalises to one space.
    """
    checkpoint_dir(docs.sparkSession)
    clean = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    recipes = clean.select(F.monotonically_increasing_id().alias("row"), "id",
                           F.sha2("text", 256).alias("text_sha256"), _chunks(F.col("text")).alias("chunks")).checkpoint()

    pieces = recipes.select("row", F.posexplode("chunks").alias("pos", "chunk")).select("row", "pos", "chunk.*")
    chunk = ["size", "quick", "strong"]
    known = pieces.groupBy(*chunk).agg(F.min(F.struct("row", "pos")).alias("chunk_id"))
    listed = (pieces.join(known, chunk).groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "chunk_id"))).alias("list"))
              .select("row", F.col("list.chunk_id").alias("recipe")))
    rows = (recipes.select("row", "id", "text_sha256").join(listed, "row", "left")
            .withColumn("recipe", F.coalesce("recipe", F.array().cast("array<struct<row:bigint,pos:int>>"))))
    groups = rows.groupBy("recipe").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` less its exact copies: one row of each group of equal texts stays, one with the smallest id.

    Rows are told apart by id and text together, so ids may be null or repeated. Other
    columns may have any names.
    """
    # Names longer than all of the documents' columns together can't clash with one.
    id_name, digest, stays = (name + "_" * sum(map(len, docs.columns)) for name in ("copy_id", "copy_digest", "one_stays"))
    marks = measured(exact_copies(docs, id_col, text_col).groupBy(F.col(id_col).alias(id_name), F.col("text_sha256").alias(digest))
                     .agg(F.max("kept").alias(stays), F.count("*").alias("n_rows"))
                     .where(~F.col(stays) | (F.col("n_rows") > 1)).drop("n_rows"))
    same = F.col(id_col).eqNullSafe(F.col(id_name)) & (F.sha2(normalised(F.col(text_col)), 256) == F.col(digest))
    one_each = docs.join(marks.where(stays), same).dropDuplicates([id_name, digest]).select(docs.columns)
    return docs.join(marks, same, "left_anti").unionByName(one_each)
