"""Text-file sources and generic table operations on small hand-made inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkloom.operators import tables as ops
from sparkloom.sources.tables import SCHEMAS
from sparkloom.sources.text import read_counts, read_labeled_csv, read_labeled_text, read_lines


def test_text_file_sources(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one two\n\nthree\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("x\n", encoding="utf-8")
    lines = read_lines(spark, str(tmp_path / "*.txt"))
    assert sorted(r["value"] for r in lines.collect()) == ["", "one two", "three", "x"]
    assert {r["path"].rsplit("/", 1)[-1] for r in lines.collect()} == {"a.txt", "b.txt"}

    (tmp_path / "counts").mkdir()
    (tmp_path / "counts" / "p0").write_text("a\t2\nbad\nb\t1.5\n c \t -3 \n", encoding="utf-8")
    got = {(r["word"], r["n"]) for r in read_counts(spark, str(tmp_path / "counts")).collect()}
    assert got == {("a", 2), ("c ", -3)}

    (tmp_path / "s").mkdir()
    (tmp_path / "s" / "x.txt").write_text("1 2 round\n1  2 x\n", encoding="utf-8")
    (tmp_path / "s" / "y.csv").write_text("1,2,3,4,1\nx1,x2,x3,x4,c\n", encoding="utf-8")
    txt = read_labeled_text(spark, str(tmp_path / "s" / "*.txt")).where("valid").collect()
    assert [(r["features"], r["label"]) for r in txt] == [([1.0, 2.0], "round")]
    csv = read_labeled_csv(spark, str(tmp_path / "s" / "*.csv"), 4).where("valid").collect()
    assert [(r["features"], r["label"]) for r in csv] == [([1.0, 2.0, 3.0, 4.0], 1)]


def _cities(spark):
    rows = [(1, "b", 10, "AAA"), (2, " a", None, "aaa"), (3, "", 5, None), (4, "b", 10, "BBB")]
    return spark.createDataFrame(rows, SCHEMAS["cities"])


def test_required_fields_and_domain(spark):
    ok, bad = ops.require_fields(_cities(spark), ["city_name", "population", "country_code"])
    assert sorted(r["id"] for r in ok.collect()) == [1, 4]
    assert {(r["id"], r["missing"]) for r in bad.collect()} == {(2, "population"), (3, "city_name")}
    domain = spark.createDataFrame([("AAA",), ("BBB",)], "country_code string")
    valid, invalid = ops.match_domain(_cities(spark), domain, "country_code")
    assert sorted(r["id"] for r in valid.collect()) == [1, 4]
    # A NULL code matches no allowed code, so it is invalid too.
    assert sorted(r["id"] for r in invalid.collect()) == [2, 3]


def test_lookup_project_sort_and_page(spark):
    cities = _cities(spark)
    assert sorted(r["id"] for r in ops.lookup(cities, "id", [2, 9, 4]).collect()) == [2, 4]
    keys = spark.createDataFrame([(4,), (None,)], "id long")
    assert [r["id"] for r in ops.lookup(cities, "id", keys).collect()] == [4]
    assert ops.project(cities, ["country_code"]).count() == 4
    ordered = ops.sort_rows(cities.repartition(3), [F.col("population").desc_nulls_last()], "id").collect()
    assert [(r["position"], r["id"]) for r in sorted(ordered, key=lambda r: r["position"])] == \
        [(1, 1), (2, 4), (3, 3), (4, 2)]
    second = ops.page_rows(cities, [F.col("city_name").asc()], "id", 2, 2).collect()
    assert [(r["position"], r["id"]) for r in sorted(second, key=lambda r: r["position"])] == [(3, 1), (4, 4)]


def test_jdbc_round_trip_with_partitioned_read(spark, tmp_path):
    from sparkloom.sources.jdbc import scan_jdbc, write_jdbc

    # An embedded Derby database lives inside this process; no server is started.
    url = f"jdbc:derby:{tmp_path / 'db'};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    cities = _cities(spark).select("id", "city_name", "population", "country_code")
    write_jdbc(cities, url, "CITIES", properties=props)
    back = scan_jdbc(spark, url, "CITIES", "id", num_partitions=3, properties=props)
    assert back.rdd.getNumPartitions() == 3
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in cities.collect())
