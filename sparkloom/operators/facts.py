"""Joins of rows to facts about their groups that never gather a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most facts, in rows and in bytes, that are sent to every executor.
MOST_ROWS = 10_000
MOST_BYTES = 32 << 20
#: Parts that each group is dealt to where its facts are too many to send.
PARTS = 64


def with_facts(rows: DataFrame, facts: DataFrame, key: str, most_rows: int = MOST_ROWS) -> DataFrame:
    """``rows`` left-joined to ``facts``, which has one row for each ``key``.

    A group may hold most rows. Few facts are therefore broadcast, after their size is
    known; otherwise every fact is copied to some parts of its group, and rows are dealt to
    those parts by their content.
    """
    known = facts.limit(most_rows + 1).toArrow()
    if known.num_rows <= most_rows and known.nbytes <= MOST_BYTES:
        return rows.join(F.broadcast(rows.sparkSession.createDataFrame(known, facts.schema)), key, "left")
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)))
    copies = facts.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return dealt.join(copies, [key, "_part"], "left").drop("_part")
