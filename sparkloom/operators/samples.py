"""Labelled numeric samples: parsing sample files, cleaning, splitting and scaling.

A *sample* row is ``sample_id, dataset, features ARRAY<DOUBLE>, label``. All jobs work
on any number of datasets at once; per-dataset statistics are small tables (one row
per dataset, or per dataset and position) that are brought back to the rows without
shuffling these by dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.functions.numbers import DECIMAL_PATTERN, SIGNED_INTEGER_PATTERN, strict_decimal
from sparkloom.functions.split import is_test
from sparkloom.functions.text import strip_blanks
from sparkloom.operators.facts import with_facts


def _all_decimal(arr: Column) -> Column:
    return F.forall(arr, lambda f: f.rlike(DECIMAL_PATTERN))


def _as_doubles(arr: Column) -> Column:
    return F.transform(arr, lambda f: strict_decimal(f))


def parse_space_separated(lines: DataFrame, text: str = "value") -> DataFrame:
    """Split lines at every single space; the last field is a text label.

    Adds ``features``, ``label`` and ``valid``. A line is valid when it has at least two
    fields, none empty, and every field but the last is a finite decimal number.
    """
    fields = F.split(F.col(text), " ")
    n = F.size(fields)
    head = F.slice(fields, 1, F.greatest(n - 1, F.lit(1)))
    feats = _as_doubles(head)
    valid = ((n >= 2) & ~F.exists(fields, lambda f: f == "") & _all_decimal(head)
             & F.forall(feats, lambda x: x.isNotNull()))
    valid = F.coalesce(valid, F.lit(False))
    return (lines.withColumn("valid", valid)
            .withColumn("features", F.when(F.col("valid"), feats))
            .withColumn("label", F.when(F.col("valid"), F.element_at(fields, -1))))


def parse_comma_separated(lines: DataFrame, width: int = 4, text: str = "value") -> DataFrame:
    """Split headerless CSV lines into ``width`` numbers and an integer label.

    Blanks around a field are ignored. Adds ``features``, ``label`` and ``valid``.
    """
    fields = F.transform(F.split(F.col(text), ","), lambda f: strip_blanks(f))
    head = F.slice(fields, 1, width)
    feats = _as_doubles(head)
    last = F.element_at(fields, -1)
    label = F.when(last.rlike(SIGNED_INTEGER_PATTERN), last.try_cast("int"))
    valid = ((F.size(fields) == width + 1) & _all_decimal(head)
             & F.forall(feats, lambda x: x.isNotNull()) & label.isNotNull())
    valid = F.coalesce(valid, F.lit(False))
    return (lines.withColumn("valid", valid)
            .withColumn("features", F.when(F.col("valid"), feats))
            .withColumn("label", F.when(F.col("valid"), label)))


def mode_width(rows: DataFrame, key: str = "dataset", length: Column | None = None) -> DataFrame:
    """``key``, ``width``: the most frequent array length per key, ties to the larger."""
    length = F.size("features") if length is None else length
    return (rows.groupBy(key, length.alias("len")).agg(F.count(F.lit(1)).alias("cnt"))
            .groupBy(key).agg(F.max_by("len", F.struct("cnt", "len")).alias("width")))


@dataclass
class CleanSamples:
    """Outputs of :func:`clean_samples`."""

    features: DataFrame
    """One clean, unambiguous feature row per sample id: ``sample_id, dataset, features``."""
    marked: DataFrame
    """``features`` with ``label`` and ``label_versions``, the number of different labels (or NULL)."""
    labelled: DataFrame
    """Clean labelled samples: ``sample_id, dataset, features, label``."""
    unlabelled: DataFrame
    """Clean samples with no target row: ``sample_id, dataset, features``."""
    rejected: DataFrame
    """``sample_id, reason`` for malformed or conflicting ids."""
    widths: DataFrame
    """``dataset, width``."""


def clean_samples(feature_rows: DataFrame, target_rows: DataFrame) -> CleanSamples:
    """Pair features with classes by sample id, dropping copies and bad rows.

    Identical repeated rows count once. A dataset's width is its most frequent feature
    count. A feature row is clean with no null element and the dataset's width. An id
    with two different feature rows, or two different labels, is left out.
    """
    rows = feature_rows.select("sample_id", "dataset", "features").distinct()
    widths = mode_width(rows)
    per_id = (rows.groupBy("sample_id")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.first("dataset").alias("dataset"),
                   F.first("features").alias("features")))
    checked = (with_facts(per_id, widths, "dataset")
               .withColumn("reason", F.when(F.col("versions") > 1, F.lit("conflicting_features"))
                           .when(F.exists("features", lambda x: x.isNull()), F.lit("null_feature"))
                           .when(F.size("features") != F.col("width"), F.lit("wrong_width"))))
    features = checked.where(F.col("reason").isNull()).select("sample_id", "dataset", "features")

    labels = (target_rows.select("sample_id", "label").distinct()
              .groupBy("sample_id")
              .agg(F.count(F.lit(1)).alias("label_versions"), F.first("label").alias("label")))
    marked = features.join(labels, "sample_id", "left")
    rejected = (checked.where(F.col("reason").isNotNull()).select("sample_id", "reason")
                .unionByName(labels.where(F.col("label_versions") > 1)
                             .select("sample_id", F.lit("conflicting_labels").alias("reason"))))
    return CleanSamples(features, marked, labelled(marked), unlabelled(marked), rejected, widths)


def labelled(marked: DataFrame) -> DataFrame:
    """The marked samples that have one label."""
    return marked.where("label_versions = 1").drop("label_versions")


def unlabelled(marked: DataFrame) -> DataFrame:
    """The marked samples that have no label."""
    return marked.where("label_versions is null").drop("label", "label_versions")


def split_samples(samples: DataFrame, id_col: str = "sample_id", seed: int = 10,
                  test_percent: int = 30) -> DataFrame:
    """Adds ``is_test`` by the seeded MD5 rule; no shuffle, no dependence on order."""
    return samples.withColumn("is_test", is_test(id_col, seed, test_percent))


def count_classes(split: DataFrame, key: str = "dataset") -> DataFrame:
    """Per dataset: part sizes, distinct training labels and their range."""
    train_label = F.when(~F.col("is_test"), F.col("label"))
    return split.groupBy(key).agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
        F.count(F.when(F.col("is_test"), 1)).alias("test_rows"),
        F.count_distinct(train_label).alias("classes"),
        F.min(train_label).alias("min_label"),
        F.max(train_label).alias("max_label"))


def count_fields(feature_rows: DataFrame, key: str = "dataset") -> DataFrame:
    """Per dataset: distinct rows, smallest and largest width (label included), and
    the number of rows whose width differs from the most frequent one."""
    widths = (feature_rows.select("sample_id", key, "features").distinct()
              .groupBy(key, F.size("features").alias("width")).agg(F.count(F.lit(1)).alias("n")))
    return widths.groupBy(key).agg(
        F.sum("n").alias("rows"),
        (F.min("width") + 1).cast("int").alias("min_fields"),
        (F.max("width") + 1).cast("int").alias("max_fields"),
        (F.sum("n") - F.max("n")).alias("ragged_rows"))


def position_stats(samples: DataFrame, key: str = "dataset") -> DataFrame:
    """Per dataset and 0-based position: min, max, mean and population deviation."""
    return (samples.select(key, F.posexplode("features").alias("pos", "x"))
            .groupBy(key, "pos").agg(
                F.min("x").alias("min_value"), F.max("x").alias("max_value"),
                F.avg("x").alias("mean_value"), F.stddev_pop("x").alias("sd"))
            .withColumn("pos", F.col("pos").cast("int")))


def standardize(samples: DataFrame, fit_on: DataFrame | None = None, key: str = "dataset") -> DataFrame:
    """Z-score every feature per dataset with the population deviation (0 when constant).

    The statistics are one small row per dataset (arrays as wide as the features),
    brought back to the samples; the rescaling is one ``transform`` over each array.
    """
    stats = position_stats(samples if fit_on is None else fit_on, key)
    per_dataset = stats.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean_value", "sd"))).alias("st"))
    scaled = F.transform(
        "features",
        lambda x, i: F.when(F.col("st")[i]["sd"] > 0,
                            (x - F.col("st")[i]["mean_value"]) / F.col("st")[i]["sd"])
        .otherwise(F.lit(0.0)))
    return (with_facts(samples, per_dataset, key)
            .withColumn("features", scaled).drop("st"))
