"""Generic keyed-table operations used by the table-editing jobs.

Each returns DataFrames; none collects rows. Small dimension tables (allowed codes,
key lists) are joined with ``left_semi``/``left_anti`` so Spark can broadcast them
when its size statistics allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.functions.text import strip_blanks
from sparkloom.operators.ordering import number_rows, page


def project(df: DataFrame, cols: list[str]) -> DataFrame:
    """The listed columns of every row, duplicates kept."""
    return df.select(*cols)


def lookup(df: DataFrame, key: str, keys: DataFrame | list) -> DataFrame:
    """Rows whose ``key`` equals one of ``keys`` (a list, or a DataFrame with that column)."""
    if isinstance(keys, DataFrame):
        return df.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_semi")
    return df.where(F.col(key).isin(list(keys)))


def require_fields(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: rows with every column present and not blank, and the
    rest with ``missing``, the first column that failed."""
    missing = None
    for c in reversed(cols):
        bad = F.col(c).isNull() | (F.length(strip_blanks(F.col(c).cast("string"))) == 0)
        missing = F.when(bad, F.lit(c)) if missing is None else F.when(bad, F.lit(c)).otherwise(missing)
    checked = df.withColumn("missing", missing)
    return (checked.where(F.col("missing").isNull()).drop("missing"),
            checked.where(F.col("missing").isNotNull()))


def match_domain(df: DataFrame, domain: DataFrame, on: str, domain_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: rows whose ``on`` value is, or is not, in ``domain``."""
    allowed = domain.select(F.col(domain_col or on).alias(on)).distinct()
    return df.join(allowed, on, "left_semi"), df.join(allowed, on, "left_anti")


def sort_rows(df: DataFrame, by: list[Column], key: str, name: str = "position") -> DataFrame:
    """The whole table in ``by`` order, ties broken by the unique ``key``, with dense
    1-based positions computed without a single-task window."""
    return number_rows(df, [*by, F.col(key).asc()], name)


def page_rows(df: DataFrame, by: list[Column], key: str, page_no: int, size: int = 10) -> DataFrame:
    """One page of ``size`` rows of the table in ``by`` order (ties by ``key``)."""
    return page(df, [*by, F.col(key).asc()], page_no, size)
