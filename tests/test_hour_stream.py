"""The hourly table of submissions: late and repeated events, restarts and replayed batches."""

from __future__ import annotations

import os

from conftest import rows_of
from pyspark.sql import functions as F

from sparkloom.sources.tables import read_table
from sparkloom.streaming.hours import run_hour_stream


def test_any_division_gives_the_same_hours(spark, odd_dir, tmp_path):
    source, tables = str(tmp_path / "events"), str(tmp_path / "tables")
    events = read_table(spark, odd_dir, "grade_events")
    share = F.pmod(F.xxhash64("event_id"), F.lit(3))
    whole = str(tmp_path / "whole")
    events.coalesce(1).write.parquet(whole)
    want = rows_of(run_hour_stream(spark, whole, str(tmp_path / "once"), str(tmp_path / "c0")))
    assert sum(row[1] for row in want.elements()) == events.select("event_id").distinct().count()

    events.where(share == 0).repartition(2).write.parquet(source)
    run_hour_stream(spark, source, tables, str(tmp_path / "c1"), max_files_per_trigger=1)
    # More events arrive after the stop, some of them for the second time.
    events.where(share < 2).coalesce(1).write.mode("append").parquet(source)
    run_hour_stream(spark, source, tables, str(tmp_path / "c1"))
    events.where(share == 2).coalesce(1).write.mode("append").parquet(source)
    assert rows_of(run_hour_stream(spark, source, tables, str(tmp_path / "c1"))) == want

    # Without its record of completion, the last batch runs again.
    commits = tmp_path / "c1" / "commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if (commits / name).exists():
            (commits / name).unlink()
    assert rows_of(run_hour_stream(spark, source, tables, str(tmp_path / "c1"))) == want
