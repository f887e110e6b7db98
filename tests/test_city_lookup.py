"""Indexed search, deep pages, repairs and likely repeats of cities."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sparkloom.operators import cities as ops
from sparkloom.operators.city_search import build_index, search_index
from sparkloom.plans import cities as plans
from sparkloom.sources.tables import SCHEMAS, read_table
from sparkloom.sources.versions import read_latest


def _edits(a, b):
    """Fewest characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("text", ["new qv", "NEW", "a", "é", "an 1", "zzzz", "", "  ", "ton on to", "12", "x" * 40])
def test_index_finds_what_a_scan_finds(spark, odd_dir, text):
    cities = read_table(spark, odd_dir, "cities")
    got = search_index(cities, build_index(cities), text)
    assert sorted(r["id"] for r in got.collect()) == sorted(r["id"] for r in ops.search(cities, text).collect())


def test_index_finds_the_end_of_a_row(spark):
    # Made-up cities for the test.
    cities = spark.createDataFrame([(1, "Ab", None, "XY"), (2, None, 7, None), (3, "", 10, "Q")], SCHEMAS["cities"])
    index = build_index(cities).cache()
    found = {text: [r["id"] for r in search_index(cities, index, text).collect()] for text in ("y", "xy", "q", "7", "ab 1")}
    assert found == {"y": [1], "xy": [1], "q": [3], "7": [2], "ab 1": [1]}


def test_repairing_again_changes_nothing(spark, odd_dir, tmp_path):
    plans.repair_cities(spark, odd_dir, str(tmp_path / "cities"))
    table = read_latest(spark, str(tmp_path / "cities"), SCHEMAS["cities"])
    assert table.count() == read_table(spark, odd_dir, "cities").count()
    assert ops.repair(table, read_table(spark, odd_dir, "countries")).where("repaired").isEmpty()


def _plain_matches(cities, forms):
    found = {}
    for f in forms:
        near = [(_edits(f["city_name"].strip().lower(), c["city_name"].strip().lower()), c["id"]) for c in cities
                if c["city_name"] and c["city_name"].strip() and c["country_code"] == f["country_code"]
                and abs(len(c["city_name"].strip()) - len(f["city_name"].strip())) <= 1]
        near = sorted(m for m in near if m[0] <= 1)
        found[f["change_id"]] = (len(near), near[0][1] if near else None, near[0][0] if near else None)
    return found


def _found(df):
    rows = df.collect()
    found = {r["change_id"]: (r["matches"], r["match_id"], r["edits"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_likely_repeats_by_hand(spark):
    # Made-up cities and forms for the test.
    names = ["Ulm", " ulm ", "Ulme", "Um", "lUm", "", None, "Köln", "Uln"]
    cities = spark.createDataFrame([(i, name, 1, "AAA") for i, name in enumerate(names, 1)] + [(99, "Ulm", 1, "BBB")],
                                   SCHEMAS["cities"])
    asked = ["ULM", "Koln", "Mul", "X", "ulm"]
    forms = spark.createDataFrame([(i, dt.datetime(2026, 1, 1), "create", None, name, "1", "AAA")
                                   for i, name in enumerate(asked)], SCHEMAS["city_changes"])
    countries = spark.createDataFrame([("AAA", "A", "X"), ("BBB", "B", "Y")], SCHEMAS["countries"])
    got = _found(ops.find_existing(cities, ops.validate_changes(forms, countries)))
    assert got == {0: (5, 1, 0), 1: (1, 8, 1), 2: (0, None, None), 3: (0, None, None), 4: (5, 1, 0)}


def test_likely_repeats_equal_a_comparison_of_all_names(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        forms = plans._validated(spark, folder).where("accepted and action = 'create'").collect()
        want = _plain_matches(read_table(spark, folder, "cities").collect(), forms)
        assert _found(plans.find_existing_cities(spark, folder)) == want
