"""Streaming word count with a durable, restartable counts table.

Lines are read as a file stream and tokenized per micro-batch. A streaming
aggregation (``groupBy(word).count()``, kept in Spark's checkpointed state store)
emits, in update mode, the new totals of the words seen in each batch.
``foreachBatch`` replaces those words' rows in the counts table, which lies in hash
buckets of words: the next table version rewrites only the buckets of the batch's words.

Replacing totals (rather than adding batch counts) makes a batch that is run again
after a failure harmless. Such a batch is read in full, so that its state is committed.
The file source and the state store resume from the checkpoint, so a restart
neither loses nor recounts lines. Words never expire, so no watermark is needed;
the state holds one row per distinct word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators.text import words
from sparkloom.sources.buckets import BucketTable
from sparkloom.sources.tables import stream_table

COUNTS_SCHEMA = "word string, n bigint"


def start_word_count_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming word count over ``source``; returns the StreamingQuery."""
    lines = stream_table(spark, source, "corpus_lines", max_files_per_trigger)
    totals = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def merge(batch: DataFrame, epoch: int) -> None:
        changed = batch.select("word", "n").persist()
        try:
            BucketTable(spark, table_root, "word", COUNTS_SCHEMA).update(
                changed, lambda held, new: held.join(new.select("word"), "word", "left_anti").unionByName(new))
        finally:
            changed.unpersist()

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def counts_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed counts table (empty before the first batch)."""
    return BucketTable(spark, table_root, "word", COUNTS_SCHEMA).read()
