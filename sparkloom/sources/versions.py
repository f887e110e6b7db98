"""Versioned table folders: publish a new version, read the newest one.

Parquet has no in-place update, so every change writes a complete new version to
``<root>/v=<number>``. Spark's file commit protocol writes ``_SUCCESS`` only after
all tasks committed, so a reader that takes the newest version with ``_SUCCESS``
sees either the old or the new table, never a mix. A failed attempt leaves a folder
without ``_SUCCESS``; it is never read, and the rerun writes the next number.
This assumes one writer per table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """``(number, path, committed)`` for every version folder under ``root``."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        number = name[len(_PREFIX):].split("-", 1)[0]
        if status.isDirectory() and name.startswith(_PREFIX) and number.isdigit():
            full = status.getPath().toString()
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(full + "/_SUCCESS"))
            out.append((int(number), full, done))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None."""
    committed = [(n, p) for n, p, done in list_versions(spark, root) if done]
    return max(committed)[1] if committed else None


def is_committed(spark: SparkSession, root: str, number: int | None) -> bool:
    """Whether version ``number`` under ``root`` is committed; with ``number`` None,
    whether ``root`` itself holds a committed write."""
    if number is None:
        fs, path, jvm = _fs(spark, root)
        return fs.exists(jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/_SUCCESS"))
    return any(n == number and done for n, _, done in list_versions(spark, root))


def version_path(spark: SparkSession, root: str, number: int) -> str:
    """A new folder for version ``number``. A folder left by a failed attempt at the same
    number is not reused or removed; the new attempt gets a suffixed name."""
    taken = any(n == number for n, _, _ in list_versions(spark, root))
    suffix = f"-{uuid.uuid4().hex[:12]}" if taken else ""
    return f"{root.rstrip('/')}/{_PREFIX}{number:06d}{suffix}"


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root`` and return its path."""
    spark = df.sparkSession
    versions = list_versions(spark, root)
    number = (versions[-1][0] + 1) if versions else 1
    path = version_path(spark, root, number)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short name for the present content of files or folders: their files' names, sizes and
    times of change. Results saved under it are found again until the data changes."""
    seen = []
    for p in paths:
        fs, path, _ = _fs(spark, p)
        todo = [fs.getFileStatus(path)]
        while todo:
            status = todo.pop()
            if status.isDirectory():
                todo += list(fs.listStatus(status.getPath()))
            else:
                seen.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:24]
