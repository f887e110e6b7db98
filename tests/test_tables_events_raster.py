"""City table changes, grade events and raster labels on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root, duck_for
from sparkloom.operators import cities as city_ops
from sparkloom.operators import raster as raster_ops
from sparkloom.plans import cities as city_plans
from sparkloom.sources.tables import SCHEMAS
from sparkloom.sources.versions import latest_version, list_versions, publish_version, read_latest

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def _changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["city_changes"])


def _countries(spark):
    return spark.createDataFrame([("AAA", "A", "X"), ("BBB", "B", "Y")], SCHEMAS["countries"])


def test_insert_update_delete_by_hand(spark):
    # Made-up cities and forms for the test, one per validation rule.
    cities = spark.createDataFrame([(1, "One", 10, "AAA"), (2, "Two", 20, "AAA"), (5, "Five", 50, "BBB")],
                                   SCHEMAS["cities"])
    changes = _changes(spark, [
        (1, T0, "create", None, "New A", " 1,000", "AAA"),        # thousands separator: rejected
        (2, T0, "create", None, "New A", " 100 ", "AAA"),
        (3, T0 + dt.timedelta(1), "create", None, "New B", "7", "BBB"),
        (4, T0, "update", 9, "Nine", "9", "AAA"),                 # unknown id: no effect
        (5, T0, "delete", 2, None, None, None),
        (6, T0, "update", 1, "  ", "5", "AAA"),                   # blank name: rejected
        (7, T0, "update", 1, "Uno", "11", "aaa"),                 # code case matters: rejected
        (8, T0, "delete", None, None, None, None),
        (9, T0, "rename", 1, "x", "1", "AAA"),
    ])
    v = city_ops.validate_changes(changes, _countries(spark))
    reasons = {r["change_id"]: r["reason"] for r in v.collect()}
    assert reasons == {1: "bad_population", 2: None, 3: None, 4: None, 5: None, 6: "missing_name",
                       7: "unknown_country", 8: "missing_id", 9: "bad_action"}
    final = city_ops.apply_changes(cities, v)
    assert sorted(r["id"] for r in final.collect()) == [1, 5, 6, 7]
    inserted = {r["id"]: r["population"] for r in city_ops.insert(cities, v).collect()}
    assert inserted[6] == 100 and inserted[7] == 7


def test_update_after_delete_and_create_then_update(spark):
    cities = spark.createDataFrame([(1, "One", 10, "AAA")], SCHEMAS["cities"])
    changes = _changes(spark, [
        (1, T0, "delete", 1, None, None, None),
        (2, T0 + dt.timedelta(1), "update", 1, "Back", "3", "AAA"),
        (3, T0, "update", 2, "Early", "4", "AAA"),
        (4, T0 + dt.timedelta(2), "create", None, "Two", "2", "BBB"),
        (5, T0 + dt.timedelta(3), "update", 2, "Late", "5", "BBB"),
    ])
    v = city_ops.validate_changes(changes, _countries(spark))
    assert [tuple(r) for r in city_ops.apply_changes(cities, v).collect()] == [(2, "Late", 5, "BBB")]


def test_apply_equals_one_by_one_replay(spark):
    data_dir = os.path.join(data_root(), "odd")
    con = duck_for(data_dir)
    rows = {r[0]: list(r) for r in con.sql("SELECT id, city_name, population, country_code FROM cities").fetchall()}
    accepted = {r[0] for r in con.sql(city_plans.VALIDATE_CITY_CHANGES_SQL).fetchall() if r[2]}
    forms = sorted({r for r in con.sql("SELECT change_id, submitted_at, action, id, city_name, population, "
                                       "country_code FROM city_changes").fetchall() if r[0] in accepted},
                   key=lambda r: (r[1], r[0]))
    top, made, touched = max(rows), 0, []
    for change_id, _, action, cid, name, pop, code in forms:
        hit = action == "create" or cid in rows
        if action == "create":
            made += 1
            rows[top + made] = [top + made, name, int(pop.strip(" \t\n\r\f\v")), code]
        elif action == "update" and cid in rows:
            rows[cid] = [cid, name, int(pop.strip(" \t\n\r\f\v")), code]
        elif action == "delete":
            rows.pop(cid, None)
        if hit:
            cid = top + made if action == "create" else cid
            touched.append((cid, change_id, *(rows[cid][1:] if cid in rows else [None] * 3)))
    got = sorted(tuple(r) for r in city_plans.apply_city_changes(spark, data_dir).collect())
    assert got == sorted(tuple(v) for v in rows.values())
    steps = city_plans.city_change_audit(spark, data_dir).orderBy("id", "step").collect()
    want = sorted(touched, key=lambda t: t[0])
    assert [(r["id"], r["change_id"], r["city_name"], r["population"], r["country_code"]) for r in steps] == want
    assert all(b["step"] == (a["step"] + 1 if a["id"] == b["id"] else 1) for a, b in zip(steps, steps[1:]))


def test_changes_go_to_the_next_version_of_a_given_table(spark, small_dir, tmp_path):
    for version in (1, 2):
        city_plans.apply_city_changes(spark, small_dir, str(tmp_path))
        assert [n for n, _, done in list_versions(spark, str(tmp_path)) if done] == list(range(1, version + 1))


def test_versions_publish_and_read_newest(spark, tmp_path):
    root = str(tmp_path / "t")
    assert latest_version(spark, root) is None
    publish_version(spark.createDataFrame([(1,)], "a int"), root)
    publish_version(spark.createDataFrame([(2,)], "a int"), root)
    (tmp_path / "t" / "v=000003").mkdir()  # an attempt that never committed
    assert [n for n, _, done in list_versions(spark, root) if done] == [1, 2]
    assert read_latest(spark, root).first()["a"] == 2


EVENTS = "event_id long, ts timestamp, seq long, received_at timestamp, payload string"


def _labels(spark, cells):
    rows = spark.createDataFrame([(1, r, c) for r, c in cells], "image_id long, r int, c int")
    return {(r["r"], r["c"]): r["label"] for r in raster_ops.yokoi(rows).collect()}


def test_yokoi_shapes(spark):
    assert _labels(spark, [(0, 0)]) == {(0, 0): 0}
    assert _labels(spark, [(0, 0), (1, 1)]) == {(0, 0): 0, (1, 1): 0}
    assert _labels(spark, [(0, 0), (0, 1), (0, 2)]) == {(0, 0): 1, (0, 1): 2, (0, 2): 1}
    plus = _labels(spark, [(1, 1), (0, 1), (2, 1), (1, 0), (1, 2)])
    assert plus[(1, 1)] == 4 and all(plus[p] == 1 for p in plus if p != (1, 1))
    tee = _labels(spark, [(0, 0), (0, 1), (0, 2), (1, 1)])
    assert tee[(0, 1)] == 3
    block = _labels(spark, [(r, c) for r in range(3) for c in range(3)])
    assert block[(1, 1)] == 5 and sum(v == 1 for v in block.values()) == 8


def test_label_rows_draw_digits_and_spaces(spark):
    rows = spark.createDataFrame([(1, 0, "0111"), (1, 2, "1"), (1, 0, "0111")], SCHEMAS["raster_rows"])
    labels = raster_ops.yokoi(raster_ops.pixels(rows))
    drawn = {r["r"]: r["text"] for r in raster_ops.label_rows(labels).collect()}
    assert drawn == {0: " 121", 1: "    ", 2: "0   "}
    hist = {(r["label"], r["pixels"]) for r in raster_ops.histogram(labels).where(F.col("pixels") > 0).collect()}
    assert hist == {(0, 1), (1, 2), (2, 1)}


def test_label_rows_are_joined_without_a_broadcast(spark, capsys):
    labels = spark.createDataFrame([(1, 0, 0, 3), (1, 2, 1, 4)], "image_id long, r int, c int, label int")
    drawn = raster_ops.label_rows(labels)
    assert sorted(tuple(r) for r in drawn.collect()) == [(1, 0, "3 "), (1, 1, "  "), (1, 2, " 4")]
    drawn.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "BroadcastHashJoin" not in plan.split("== Initial Plan ==")[0]
