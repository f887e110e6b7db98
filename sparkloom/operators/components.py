"""Connected components of a graph given as a table of links.

Alternates two steps until no label changes: every node hooks its neighbours to the
smallest node it knows, on the larger side and then on the smaller side (the large-star
and small-star steps). Links stay in Spark throughout, each round is written to the
shared checkpoint folder, and the number of rounds grows with the logarithm of the
number of nodes, also for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.session import checkpoint_dir


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One hooking step over ``(a, b)`` links with ``a > b``."""
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        pairs = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        pairs = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
    return pairs.where("a > b").distinct()


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, label`` for each node that has a link: the smallest node it can reach.

    Links may repeat, point either way or join a node to itself. An empty table gives an
    empty result; a link with a null end joins nothing.
    """
    checkpoint_dir(links.sparkSession)
    current = (links.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    mark = None
    while True:
        current = _star(_star(current, True), False).checkpoint()
        row = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if tuple(row) == mark:
            break
        mark = tuple(row)
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
