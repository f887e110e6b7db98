"""Seeded, partition-independent sampling rules.

A row's part depends only on the seed and its id: the first 8 hex digits of the MD5
of ``"<seed>:<id>"``, read as an unsigned number, modulo a base. Re-partitioning,
re-ordering or re-running never moves a row to the other part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(*parts: str | int | Column, base: int = 100) -> Column:
    """``int(md5("<p1>:<p2>:...")[:8], 16) % base`` as BIGINT."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    key = F.concat_ws(":", *[c.cast("string") for c in cols])
    head = F.substring(F.md5(key), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(base))


def is_test(id_col: str | Column, seed: int = 10, test_percent: int = 30) -> Column:
    """True when the row falls in the seeded test share."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return md5_bucket(seed, c, base=100) < test_percent
