"""Explicit schemas for the project's tables, and a reader that applies them.

Reading with a declared schema skips schema inference, fails fast on a type change,
and lets the parquet scan prune every column a job does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "corpus_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "count_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "sample_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "feature_rows": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]),
    "target_rows": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "countries": T.StructType([
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]),
    "cities": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("country_code", T.StringType()),
    ]),
    "city_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("population", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]),
    "grade_book": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]),
    "grade_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "raster_rows": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("r", T.IntegerType()),
        T.StructField("bits", T.StringType()),
    ]),
    "orchard_trees": T.StructType([
        T.StructField("tree_id", T.LongType()),
        T.StructField("rootstock", T.StringType()),
        T.StructField("grower", T.StringType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("moisture", T.DoubleType()),
        T.StructField("healthy", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the parquet files of ``path`` as a stream with table ``name``'s schema.

    ``path`` is a folder that new files arrive in, or a single parquet file (then its
    folder is watched for that file name only).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
