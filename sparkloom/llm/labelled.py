"""Held-out folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True for keys whose CRC-32, taken of the key as text, has this remainder; false for null."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Documents joined to at most ``rows`` labelled ids, drawn by a hash of the id.

    Returns ``doc_id, text, <label>``. An id with several labels counts with its greatest;
    rows without a label or an id are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(id_col).agg(F.max(label).alias(label))
              .orderBy(F.xxhash64(id_col), id_col).limit(rows))
    return docs.select(id_col, "text").join(F.broadcast(chosen), id_col)
