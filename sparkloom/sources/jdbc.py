"""Database tables as sources and sinks through Spark's JDBC data source.

Reads are split into ``num_partitions`` range queries on a numeric column, so a large
table is read by many tasks in parallel instead of one connection; filters and the
selected columns of a job are pushed into those queries by Spark. Writes use one
connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table``; with ``partition_column``, in ``num_partitions`` ranges between
    its smallest and largest value (found by one small query first)."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    # Spark writes column names as quoted identifiers, so the bounds query quotes too.
    quoted = f'"{partition_column}"'
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
               properties: dict | None = None) -> None:
    """Write ``df`` to ``table`` (``mode`` as in ``DataFrameWriter``)."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
