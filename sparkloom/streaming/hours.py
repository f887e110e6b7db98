"""Hourly figures of grade submissions, kept current while events stream in.

Every distinct event is held in a bucketed table. A batch adds its events there and then
counts the hours that it touched anew from that table, so late events reach their own hour,
repeated ones count once however far apart they arrive, and a batch that runs twice changes
nothing. Nothing is derived from earlier figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import grades as ops
from sparkloom.sources.buckets import BucketTable
from sparkloom.sources.tables import stream_table

EVENTS_SCHEMA = "slot bigint, event_id bigint, hour_start timestamp, id string, received_at timestamp"
HOURS_SCHEMA = "hour_start timestamp, events bigint, rejected bigint, students bigint, last_received timestamp"
#: The events of an hour are dealt to so many buckets, so that a busy hour is not one task.
SLOTS = 16


def hourly(events: DataFrame) -> DataFrame:
    """Figures per hour of distinct events; a rejected event has no student ``id``."""
    per_student = events.groupBy("hour_start", "id").agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last"))
    return per_student.groupBy("hour_start").agg(
        F.sum("n").alias("events"), F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("rejected"),
        F.count("id").alias("students"), F.max("last").alias("last_received"))


def run_hour_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every event file under ``source`` and return the hourly table.

    Running it again with the same ``checkpoint`` continues where it stopped.
    """
    held = BucketTable(spark, f"{table_root}/events", "slot", EVENTS_SCHEMA)
    hours = BucketTable(spark, f"{table_root}/hours", "hour_start", HOURS_SCHEMA)
    hour = F.floor(F.unix_micros("ts") / 3_600_000_000)
    student = F.when(F.col("accepted"), F.concat("firstname", F.lit(" "), "lastname"))
    events = ops.parse_events(stream_table(spark, source, "grade_events", max_files_per_trigger), dedupe=False).select(
        (hour * SLOTS + F.pmod("event_id", F.lit(SLOTS))).alias("slot"), "event_id",
        F.timestamp_seconds(hour * 3600).alias("hour_start"), student.alias("id"), "received_at")

    def merge(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            held.update(batch, lambda old, new: old.unionByName(new).dropDuplicates(["event_id"]))
            touched = held.read().join(batch.select("hour_start").distinct(), "hour_start", "left_semi")
            hours.update(hourly(touched), lambda old, new: old.join(new, "hour_start", "left_anti").unionByName(new))
        finally:
            batch.unpersist()

    (events.writeStream.outputMode("append").foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return hours.read()
