"""Word counting over large corpora.

Every job here is a scan, a generator (``explode`` of the token array) and a hash
aggregation. Spark aggregates partially before the shuffle, so a very frequent word
costs one row per task in the exchange, not one row per occurrence; a file that holds
a large share of all lines is likewise pre-aggregated inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.functions.numbers import strict_long
from sparkloom.functions.text import strip_blanks, tokens
from sparkloom.session import checkpoint_dir


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (1-based) and ``word``."""
    return (lines.select(*keep, F.posexplode(tokens(text)).alias("pos", "word"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def words(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence, without positions (cheaper than :func:`tokenize`)."""
    return lines.select(*keep, F.explode(tokens(text)).alias("word"))


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word``, ``n``: occurrences of every token over all lines."""
    return words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(lines: DataFrame, key: str, text: str = "value") -> DataFrame:
    """``key``, ``word``, ``n``: occurrences of every token within each key."""
    return words(lines, text, keep=(key,)).groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))


def parse_count_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Parse ``word<TAB>count`` lines; adds ``word``, ``n`` and ``valid``.

    The line is stripped of blanks, split at its first tab, and the count must be an
    optional sign and ASCII digits fitting 64 bits. Invalid lines keep ``valid`` false.
    """
    parts = F.split(strip_blanks(text), "\t", 2)
    word = parts.getItem(0)
    count_text = F.when(F.size(parts) == 2, strip_blanks(parts.getItem(1)))
    n = strict_long(count_text)
    valid = (F.size(parts) == 2) & (F.length(word) > 0) & n.isNotNull()
    return (lines.withColumn("word", F.when(valid, word))
            .withColumn("n", F.when(valid, n))
            .withColumn("valid", F.coalesce(valid, F.lit(False))))


def merge_counts(counts: DataFrame) -> DataFrame:
    """``word``, ``n``: the sum of partial counts per word."""
    return counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def file_token_stats(lines: DataFrame, path: str = "path", text: str = "value",
                     line_no: str = "line_no") -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct words and the largest line number.

    One scan: tokens are first counted per file and word. The first token of a line, or
    the lone row of a blank line, stands for the line.
    """
    pos = F.col("pos")
    per_word = (lines.select(path, line_no, F.posexplode_outer(tokens(text)).alias("pos", "word"))
                .groupBy(path, "word").agg(
                    F.count(F.when(F.coalesce(pos, F.lit(0)) == 0, 1)).alias("lines"),
                    F.count(F.when(pos.isNull(), 1)).alias("blank_lines"),
                    F.count("word").alias("tokens"),
                    F.max(line_no).alias("max_line_no")))
    return per_word.groupBy(path).agg(
        *[F.sum(c).alias(c) for c in ("lines", "blank_lines", "tokens")],
        F.count("word").alias("distinct_words"), F.max("max_line_no").alias("max_line_no"))


def keywords(counts: DataFrame, key: str = "path", k: int = 10) -> DataFrame:
    """The ``k`` words of each file that set it apart: ``key, word, n, files, score``.

    ``counts`` has ``key, word, n``. The score is ``n * ln(all files / files with the word)``,
    rounded to 9 decimals; ties go to the word that sorts first. Words that every file has
    are left out. Each task keeps its best ``k`` per file before rows move to the ranking.
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    total = counts.select(key).distinct().count()
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < total)
    best = Window.partitionBy(key).orderBy(F.desc("score"), "word")
    return (counts.join(files, "word")
            .withColumn("score", F.round(F.col("n") * F.log(F.lit(float(total)) / F.col("files")), 9))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .select(key, "word", "n", "files", "score"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """Words whose rank (1 + number of words with a larger count) is at most ``k``.

    Ties at the cut are kept. The ranking window has no partition key, but
    ``WindowGroupLimit`` keeps only the best rows of each task before they move to the
    single ranking task, so that task sees at most ``partitions * (k + ties)`` rows.
    """
    w = Window.orderBy(F.col("n").desc())
    return (counts.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("word", "n", "rank"))


def approx_distinct_words(lines: DataFrame, key: str = "path", text: str = "value",
                          lg_config_k: int = 14) -> DataFrame:
    """Per key: exact token count and an HLL estimate of the distinct tokens.

    The HLL sketch has 2^lg_config_k registers (16 KiB at the default), a relative
    standard error near 0.8% and merges partially per task, so a hot key never gathers
    its words in one place. Small sets are counted exactly by the sketch's list mode.
    """
    toks = lines.select(key, F.explode_outer(tokens(text)).alias("word"))
    return toks.groupBy(key).agg(
        F.count("word").alias("tokens"),
        F.hll_sketch_agg("word", lg_config_k).alias("sketch")).select(
        key, "tokens",
        F.when(F.col("tokens") == 0, F.lit(0.0))
         .otherwise(F.hll_sketch_estimate("sketch").cast("double")).alias("distinct_est"))


def heavy_words(lines: DataFrame, threshold: float = 0.001, text: str = "value") -> DataFrame:
    """Words whose share of all tokens is at least ``threshold``, with their share.

    Counts are aggregated partially per task before the shuffle. The token total is one
    number, fetched by a separate global aggregate and used as a literal, so no step
    gathers the distinct words in one task. The shares are exact.
    """
    total = lines.select(F.sum(F.size(tokens(text))).alias("t")).first()["t"] or 0
    if total == 0:
        return word_count(lines, text).where(F.lit(False)).select(
            "word", F.lit(0.0).alias("share_est"))
    return (word_count(lines, text)
            .where(F.col("n") >= F.lit(threshold * total))
            .select("word", (F.col("n") / F.lit(float(total))).alias("share_est")))
