"""Sample cleaning, the seeded split, scaling and nearest-neighbour rules."""

from __future__ import annotations

import hashlib
import math
import re
from sparkloom.operators import samples as ops
from sparkloom.operators.facts import with_facts
from sparkloom.plans import samples as plans

FEATURES = "sample_id long, dataset string, features array<double>"


def _split_rows(spark, rows):
    """rows: (id, dataset, features, label, is_test)."""
    return spark.createDataFrame(rows, FEATURES + ", label int, is_test boolean")


def test_split_rule_matches_md5_and_ignores_partitioning(spark, small_dir):
    split = plans.train_test_split(spark, small_dir)
    rows = split.collect()
    for r in rows:
        h = int(hashlib.md5(f"10:{r['sample_id']}".encode()).hexdigest()[:8], 16)
        assert r["is_test"] == (h % 100 < 30)
    again = {tuple(r) for r in split.repartition(7).collect()}
    assert again == {tuple(r) for r in rows}


def test_clean_samples_drop_copies_conflicts_and_bad_rows(spark):
    feats = spark.createDataFrame([
        (1, "d", [1.0, 2.0]), (1, "d", [1.0, 2.0]),      # identical copy counts once
        (2, "d", [1.0, None]),                          # null element
        (3, "d", [1.0, 2.0, 3.0]),                      # wrong width
        (4, "d", [5.0, 6.0]), (4, "d", [5.0, 7.0]),      # two different rows
        (5, "d", [0.0, 1.0]), (6, "d", [2.0, 2.0]),
    ], FEATURES)
    labels = spark.createDataFrame([(1, 0), (1, 0), (4, 1), (5, 1), (5, 2), (3, 0)], "sample_id long, label int")
    clean = ops.clean_samples(feats, labels)
    assert {r["sample_id"] for r in clean.labelled.collect()} == {1}
    assert {r["sample_id"] for r in clean.unlabelled.collect()} == {6}
    reasons = {(r["sample_id"], r["reason"]) for r in clean.rejected.collect()}
    assert reasons == {(2, "null_feature"), (3, "wrong_width"), (4, "conflicting_features"),
                       (5, "conflicting_labels")}


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, "d", [1.0, 7.0], 0), (2, "d", [3.0, 7.0], 1)], FEATURES + ", label int")
    got = {r["sample_id"]: r["features"] for r in ops.standardize(df).collect()}
    assert got == {1: [-1.0, 0.0], 2: [1.0, 0.0]}


def test_parsers_accept_and_reject(spark):
    lines = spark.createDataFrame([
        (1, "a.txt", "1 2.5 -3e2 round"), (2, "a.txt", "1  2 x"), (3, "a.txt", "NA 1 x"),
        (4, "a.txt", ""), (5, "a.txt", "1 2 "), (6, "a.txt", "1.5 Spiky"), (7, "a.txt", "1e400 x"),
    ], "line_id long, path string, value string")
    got = {r["line_id"]: (r["features"], r["label"]) for r in ops.parse_space_separated(lines).where("valid").collect()}
    assert got == {1: ([1.0, 2.5, -300.0], "round"), 6: ([1.5], "Spiky")}
    csv = spark.createDataFrame([
        (1, "a.csv", " 1, -2.5 ,3,4 ,1"), (2, "a.csv", "x1,x2,x3,x4,class"), (3, "a.csv", "1,2,3,NA,0"),
        (4, "a.csv", "1,2,3,4"), (5, "a.csv", "1,2,3,4,"), (6, "a.csv", "1,2,3,4,-0"),
    ], "line_id long, path string, value string")
    got = {r["line_id"]: (r["features"], r["label"]) for r in ops.parse_comma_separated(csv).where("valid").collect()}
    assert got == {1: ([1.0, -2.5, 3.0, 4.0], 1), 6: ([1.0, 2.0, 3.0, 4.0], 0)}


def test_facts_reach_rows_without_a_shuffle_by_their_key(spark):
    rows = spark.range(100).selectExpr("id", "if(id < 90, 'hot', null) as dataset")
    facts = spark.createDataFrame([("hot", 1), ("cold", 2)], "dataset string, fact int")
    for most_rows in (10, 0):
        joined = with_facts(rows, facts, "dataset", most_rows)
        assert joined.columns == ["dataset", "id", "fact"]
        assert joined.groupBy("fact").count().orderBy("fact").collect() == [(None, 10), (1, 90)]
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(dataset#\d+, \d+\)", plan)
