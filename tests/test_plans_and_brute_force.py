"""Physical plan shape of key jobs, and brute-force checks of jobs without SQL."""

from __future__ import annotations

import hashlib
import math

from sparkloom.plans import samples, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_prunes_and_pre_aggregates(spark, small_dir):
    plan = _plan(text.word_count_by_file(spark, small_dir))
    assert "partial_count" in plan
    assert "ReadSchema: struct<path:string,value:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_words_limits_before_the_single_partition(spark, small_dir):
    plan = _plan(text.top_words(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sample_file_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(samples.parse_labeled_csv(spark, small_dir))
    assert "PushedFilters" in plan and "EndsWith" in plan


def _test_part(line_id: int) -> bool:
    return int(hashlib.md5(f"10:{line_id}".encode()).hexdigest()[:8], 16) % 100 < 30
