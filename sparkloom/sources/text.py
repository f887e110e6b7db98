"""Plain-text sources and sinks: lines of many files, and ``word<TAB>count`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of every matching text file: ``path``, ``value``."""
    return spark.read.text(paths).select(F.input_file_name().alias("path"), "value")


def write_word_counts(counts: DataFrame, path: str, word: str = "word", n: str = "n") -> str:
    """Write ``word<TAB>n`` lines; every part file is sorted by word.

    Counts from a grouping are already hash-partitioned by word, so sorting inside
    each partition needs no further shuffle.
    """
    (counts.select(word, n)
        .sortWithinPartitions(word)
        .select(F.concat_ws("\t", F.col(word), F.col(n).cast("string")).alias("value"))
        .write.mode("errorifexists").text(path))
    return path


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>n`` files written by :func:`write_word_counts`."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        parts.getItem(0).alias("word"), parts.getItem(1).cast("bigint").alias("n"))


def read_counts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Valid ``word<TAB>count`` lines of text files as ``path, word, n``; malformed
    lines are skipped (see ``operators.text.parse_count_lines`` for the rules)."""
    from sparkloom.operators.text import parse_count_lines

    return parse_count_lines(read_lines(spark, paths)).where("valid").select("path", "word", "n")


def read_labeled_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Samples from space-separated text files, class text in the last field:
    ``path, value, features, label, valid``."""
    from sparkloom.operators.samples import parse_space_separated

    return parse_space_separated(read_lines(spark, paths))


def read_labeled_csv(spark: SparkSession, paths: str | list[str], width: int) -> DataFrame:
    """Samples from headerless CSV files, ``width`` numbers and an integer class:
    ``path, value, features, label, valid``."""
    from sparkloom.operators.samples import parse_comma_separated

    return parse_comma_separated(read_lines(spark, paths), width)


def write_rows(df: DataFrame, path: str) -> str:
    """Write a side output (rejects, reports) as parquet to a new folder."""
    df.write.mode("errorifexists").parquet(path)
    return path
