"""Joins of wide document rows to short tables without shuffling the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.session import checkpoint_dir

#: Most rows of a short table that is sent to every executor; beyond it both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def measured(short: DataFrame) -> DataFrame:
    """The table, written once, and marked for broadcast where its row count allows."""
    checkpoint_dir(short.sparkSession)
    short = short.checkpoint()
    return F.broadcast(short) if short.count() <= BROADCAST_ROWS else short


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped``. Rows with a null id stay."""
    return docs.join(measured(dropped.select(id_col).distinct()), id_col, "left_anti").select(docs.columns)
