"""Word-count jobs over the ``corpus_lines`` and ``count_lines`` tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas, and returns the result DataFrame. Jobs
that must also write files do so under a fresh folder of :func:`run_dir` before
returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import text as ops
from sparkloom.session import run_dir
from sparkloom.sources.tables import read_table, table_path
from sparkloom.sources.text import read_word_counts, write_rows, write_word_counts
from sparkloom.streaming.wordcount import counts_table, start_word_count_stream

# Token pattern for DuckDB checks: runs of anything but the six ASCII blanks.
_DUCK_TOKENS = "regexp_extract_all(value, '[^ \\t\\n\\r\\f\\x0B]+')"

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_DUCK_TOKENS}) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT path, word, count(*)::BIGINT AS n
FROM (SELECT path, unnest({_DUCK_TOKENS}) AS word FROM corpus_lines)
GROUP BY path, word
"""

TOKENIZE_LINES_SQL = f"""
SELECT line_id, (generate_subscripts(t, 1))::INT AS pos, unnest(t) AS word
FROM (SELECT line_id, {_DUCK_TOKENS} AS t FROM corpus_lines)
"""

FILE_TOKEN_STATS_SQL = f"""
WITH l AS (SELECT path, line_no, {_DUCK_TOKENS} AS t FROM corpus_lines),
s AS (SELECT path, count(*)::BIGINT AS lines,
             count(*) FILTER (WHERE len(t) = 0)::BIGINT AS blank_lines,
             sum(len(t))::BIGINT AS tokens, max(line_no)::BIGINT AS max_line_no
      FROM l GROUP BY path),
d AS (SELECT path, count(DISTINCT w)::BIGINT AS distinct_words
      FROM (SELECT path, unnest(t) AS w FROM l) GROUP BY path)
SELECT s.path, lines, blank_lines, tokens, coalesce(distinct_words, 0)::BIGINT AS distinct_words,
       max_line_no
FROM s LEFT JOIN d USING (path)
"""

FILE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
f AS (SELECT word, count(*)::BIGINT AS files FROM c GROUP BY word),
t AS (SELECT count(DISTINCT path) AS total FROM c),
s AS (SELECT path, word, n, files, round(n * ln(total / files), 9) AS score
      FROM c JOIN f USING (word) CROSS JOIN t WHERE files < total),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word COLLATE "binary") AS place FROM s)
SELECT path, word, n, files, score FROM r WHERE place <= 10
"""

TOP_WORDS_SQL = f"""
SELECT word, n, rank::INT AS rank FROM (
  SELECT word, n, rank() OVER (ORDER BY n DESC) AS rank FROM ({WORD_COUNT_SQL}))
WHERE rank <= 100
"""

# A count line: blanks stripped, split at the first tab, count a signed 64-bit integer.
_DUCK_PARSED_COUNTS = """
WITH s AS (SELECT line_id, shard,
                  regexp_replace(value, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS v
           FROM count_lines),
p AS (SELECT line_id, shard, strpos(v, chr(9)) AS tab, v FROM s),
q AS (SELECT line_id, shard, substr(v, 1, tab - 1) AS word,
             regexp_replace(substr(v, tab + 1), '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS c
      FROM p WHERE tab > 0)
SELECT line_id, shard, word, CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN try_cast(c AS BIGINT) END AS n
FROM q
"""

PARSE_COUNT_LINES_SQL = f"""
SELECT line_id, shard, word, n FROM ({_DUCK_PARSED_COUNTS}) WHERE length(word) > 0 AND n IS NOT NULL
"""

MERGE_PARTIAL_COUNTS_SQL = f"""
SELECT word, sum(n)::BIGINT AS n FROM ({PARSE_COUNT_LINES_SQL}) GROUP BY word
"""


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every token of the corpus, write ``word<TAB>n`` files sorted by word, and
    return the counts read back from those files."""
    lines = read_table(spark, data_dir, "corpus_lines")
    out = write_word_counts(ops.word_count(lines), run_dir(spark, "word_count_files"))
    return read_word_counts(spark, out)


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum valid partial counts per word; write the totals as sorted text files."""
    parsed = ops.parse_count_lines(read_table(spark, data_dir, "count_lines"))
    totals = ops.merge_counts(parsed.where("valid"))
    out = write_word_counts(totals, run_dir(spark, "merge_partial_counts"))
    return read_word_counts(spark, out)


def parse_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed count lines as ``line_id, shard, word, n``; the rest are written aside."""
    parsed = ops.parse_count_lines(read_table(spark, data_dir, "count_lines"))
    base = run_dir(spark, "parse_count_lines")
    write_rows(parsed.where(~F.col("valid")).select("line_id", "shard", "value"), f"{base}/rejected")
    return parsed.where("valid").select("line_id", "shard", "word", "n")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    return ops.tokenize(read_table(spark, data_dir, "corpus_lines"))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per corpus file."""
    return ops.word_count_by(read_table(spark, data_dir, "corpus_lines"), "path")


def file_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, blank lines, tokens, distinct words and largest line number per file."""
    return ops.file_token_stats(read_table(spark, data_dir, "corpus_lines"))


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that best set each corpus file apart from the others."""
    return ops.keywords(word_count_by_file(spark, data_dir), "path", k)


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent words, every word tied at rank ``k`` included."""
    return ops.top_words(ops.word_count(read_table(spark, data_dir, "corpus_lines")), k)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: exact token count and a sketch estimate of its distinct words."""
    return ops.approx_distinct_words(read_table(spark, data_dir, "corpus_lines"))


def word_count_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the streaming word count over ``corpus_lines`` until all of it is processed
    and return the counts table. With the same ``folder``, which holds the table and the
    checkpoint, a later run continues there."""
    base = folder or run_dir(spark, "word_count_stream")
    query = start_word_count_stream(spark, table_path(data_dir, "corpus_lines"),
                                    f"{base}/counts", f"{base}/checkpoint")
    query.awaitTermination()
    return counts_table(spark, f"{base}/counts")


def approx_heavy_words(spark: SparkSession, data_dir: str, threshold: float = 0.001) -> DataFrame:
    """Words making up at least ``threshold`` of all corpus tokens, with their share."""
    return ops.heavy_words(read_table(spark, data_dir, "corpus_lines"), threshold)
