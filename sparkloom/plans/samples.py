"""Sample jobs over ``sample_lines``, ``feature_rows`` and ``target_rows``.

The clean labelled samples (one unambiguous, well-formed feature row and one label
per sample id) feed the split, scaling, neighbour and model jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import samples as ops
from sparkloom.session import checkpoint_dir, run_dir
from sparkloom.sources.tables import read_table
from sparkloom.sources.text import write_rows

SEED = 10
TEST_PERCENT = 30


def sample_tables(spark: SparkSession, data_dir: str) -> ops.CleanSamples:
    return ops.clean_samples(read_table(spark, data_dir, "feature_rows"),
                             read_table(spark, data_dir, "target_rows"))


def split_labelled(spark: SparkSession, data_dir: str, materialize: bool = False,
                   seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Clean labelled samples with ``is_test`` under the split's ``seed``, and the dataset widths.

    With ``materialize``, the split is checkpointed to the session's shared checkpoint
    folder first: jobs that read it several times (block planning, both sides of the
    neighbour grid, part sizes) then read one written table instead of re-running the
    cleaning shuffles, and a lost executor does not send them back to the raw tables.
    """
    clean = sample_tables(spark, data_dir)
    split = ops.split_samples(clean.labelled, seed=seed, test_percent=TEST_PERCENT)
    if materialize:
        checkpoint_dir(spark)
        split = split.checkpoint(eager=True)
    return split, clean.widths


def text_lines(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_lines").where(F.col("path").endswith(suffix))


def parsed_text_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_space_separated(text_lines(spark, data_dir, ".txt"))


def parsed_csv_samples(spark: SparkSession, data_dir: str, width: int = 4) -> DataFrame:
    return ops.parse_comma_separated(text_lines(spark, data_dir, ".csv"), width)


def parse_labeled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated sample lines as numbers plus a text class; bad lines go aside."""
    parsed = parsed_text_samples(spark, data_dir)
    write_rows(parsed.where(~F.col("valid")).select("line_id", "path", "value"),
               f"{run_dir(spark, 'parse_labeled_text')}/rejected")
    return parsed.where("valid").select("line_id", "path", "features", "label")


def parse_labeled_csv(spark: SparkSession, data_dir: str, width: int = 4) -> DataFrame:
    """Headerless CSV sample lines as ``width`` numbers and an integer class."""
    parsed = parsed_csv_samples(spark, data_dir, width)
    write_rows(parsed.where(~F.col("valid")).select("line_id", "path", "value"),
               f"{run_dir(spark, 'parse_labeled_csv')}/rejected")
    return parsed.where("valid").select("line_id", "path", "features", "label")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled samples; malformed or conflicting ids are written aside."""
    clean = sample_tables(spark, data_dir)
    write_rows(clean.rejected, f"{run_dir(spark, 'attach_labels')}/rejected")
    return clean.labelled.select("sample_id", "dataset", "features", "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded test/training membership of every clean labelled sample."""
    split, _ = split_labelled(spark, data_dir)
    return split.select("sample_id", "dataset", "is_test")


def count_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part sizes and training classes per dataset."""
    split, _ = split_labelled(spark, data_dir)
    return ops.count_classes(split)


def count_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row widths per dataset, label included, and how many rows disagree."""
    return ops.count_fields(read_table(spark, data_dir, "feature_rows"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled samples z-scored per dataset and position."""
    labelled = sample_tables(spark, data_dir).labelled
    return ops.standardize(labelled).select("sample_id", "dataset", "features", "label")


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, largest and mean value of every feature position per dataset."""
    stats = ops.position_stats(sample_tables(spark, data_dir).labelled)
    return stats.select("dataset", "pos", "min_value", "max_value", "mean_value")


# DuckDB checks. Clean labelled samples, as a common table expression.
CLEAN_LABELLED_CTE = """
fr AS (SELECT DISTINCT sample_id, dataset, features FROM feature_rows),
lens AS (SELECT dataset, len(features) AS l, count(*) AS c FROM fr GROUP BY ALL),
widths AS (SELECT dataset, arg_max(l, (c, l)) AS width FROM lens GROUP BY dataset),
per_id AS (SELECT sample_id, count(*) AS v, any_value(dataset) AS dataset,
                  any_value(features) AS features FROM fr GROUP BY sample_id),
good AS (SELECT p.sample_id, p.dataset, p.features FROM per_id p JOIN widths w USING (dataset)
         WHERE v = 1 AND len(features) = width
           AND len(list_filter(features, lambda x: x IS NULL)) = 0),
lab AS (SELECT sample_id, count(*) AS v, any_value(label) AS label
        FROM (SELECT DISTINCT sample_id, label FROM target_rows) GROUP BY sample_id),
labelled AS (SELECT g.sample_id, g.dataset, g.features, l.label
             FROM good g JOIN lab l USING (sample_id) WHERE l.v = 1),
split AS (SELECT *, (('0x' || substr(md5('10:' || sample_id), 1, 8))::UBIGINT % 100) < 30 AS is_test
          FROM labelled)
"""

ATTACH_LABELS_SQL = f"WITH {CLEAN_LABELLED_CTE} SELECT sample_id, dataset, features, label FROM labelled"

TRAIN_TEST_SPLIT_SQL = f"WITH {CLEAN_LABELLED_CTE} SELECT sample_id, dataset, is_test FROM split"

COUNT_CLASSES_SQL = f"""WITH {CLEAN_LABELLED_CTE}
SELECT dataset, count(*) FILTER (WHERE NOT is_test)::BIGINT AS train_rows,
       count(*) FILTER (WHERE is_test)::BIGINT AS test_rows,
       count(DISTINCT label) FILTER (WHERE NOT is_test)::BIGINT AS classes,
       min(label) FILTER (WHERE NOT is_test) AS min_label,
       max(label) FILTER (WHERE NOT is_test) AS max_label
FROM split GROUP BY dataset
"""

COUNT_FIELDS_SQL = """
WITH fr AS (SELECT DISTINCT sample_id, dataset, features FROM feature_rows),
lens AS (SELECT dataset, len(features) AS l, count(*) AS c FROM fr GROUP BY ALL),
widths AS (SELECT dataset, arg_max(l, (c, l)) AS width FROM lens GROUP BY dataset)
SELECT dataset, count(*)::BIGINT AS rows, (min(len(features)) + 1)::INT AS min_fields,
       (max(len(features)) + 1)::INT AS max_fields,
       count(*) FILTER (WHERE len(features) <> width)::BIGINT AS ragged_rows
FROM fr JOIN widths USING (dataset) GROUP BY dataset
"""

FEATURE_RANGES_SQL = f"""WITH {CLEAN_LABELLED_CTE},
x AS (SELECT dataset, unnest(generate_series(0, len(features) - 1)) AS pos, unnest(features) AS v
      FROM labelled)
SELECT dataset, pos::INT AS pos, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM x GROUP BY dataset, pos
"""

STANDARDIZE_FEATURES_SQL = f"""WITH {CLEAN_LABELLED_CTE},
x AS (SELECT sample_id, dataset, label, unnest(generate_series(0, len(features) - 1)) AS pos,
             unnest(features) AS v FROM labelled),
s AS (SELECT dataset, pos, avg(v) AS m, stddev_pop(v) AS sd FROM x GROUP BY dataset, pos)
SELECT sample_id, dataset,
       list(CASE WHEN sd > 0 THEN (v - m) / sd ELSE 0.0 END ORDER BY pos) AS features, label
FROM x JOIN s USING (dataset, pos) GROUP BY sample_id, dataset, label
"""

# Sample lines. A finite decimal: optional sign, digits, optional fraction and exponent.
_DUCK_DECIMAL = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"

PARSE_LABELED_TEXT_SQL = f"""
WITH t AS (SELECT line_id, path, string_split(value, ' ') AS f FROM sample_lines
           WHERE suffix(path, '.txt')),
h AS (SELECT line_id, path, f, f[1:len(f) - 1] AS head FROM t)
SELECT line_id, path, list_transform(head, lambda x: x::DOUBLE) AS features, f[len(f)] AS label
FROM h
WHERE len(f) >= 2 AND len(list_filter(f, lambda x: x = '')) = 0
  AND len(list_filter(head, lambda x: NOT regexp_full_match(x, {_DUCK_DECIMAL}))) = 0
  AND len(list_filter(head, lambda x: isinf(x::DOUBLE))) = 0
"""

PARSE_LABELED_CSV_SQL = f"""
WITH t AS (SELECT line_id, path,
                  list_transform(string_split(value, ','),
                                 lambda x: regexp_replace(x, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS f
           FROM sample_lines WHERE suffix(path, '.csv'))
SELECT line_id, path, list_transform(f[1:4], lambda x: x::DOUBLE) AS features, f[5]::INT AS label
FROM t
WHERE len(f) = 5 AND len(list_filter(f[1:4], lambda x: NOT regexp_full_match(x, {_DUCK_DECIMAL}))) = 0
  AND len(list_filter(f[1:4], lambda x: isinf(x::DOUBLE))) = 0
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND try_cast(f[5] AS INT) IS NOT NULL
"""
