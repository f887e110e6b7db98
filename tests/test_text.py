"""Word counting: token rules, count-line parsing, and written files."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkloom.operators import text as ops
from sparkloom.plans import text as plans
from sparkloom.sources.text import read_word_counts, write_word_counts


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_tokens_keep_case_and_punctuation(spark):
    df = _lines(spark, ["a  A a,", "", "\ta b", " \x0b\f "])
    got = {r["word"]: r["n"] for r in ops.word_count(df).collect()}
    assert got == {"a": 2, "A": 1, "a,": 1, "b": 1}


def test_unicode_spaces_belong_to_tokens(spark):
    # U+00A0 and U+3000 are not among the six ASCII blanks, so they stay inside tokens.
    df = _lines(spark, ["x y z　w"])
    assert sorted(r["word"] for r in ops.words(df).collect()) == ["x y", "z　w"]


def test_positions_rejoin_to_collapsed_line(spark):
    df = _lines(spark, ["  one\t\ttwo three  "])
    toks = ops.tokenize(df).orderBy("pos").collect()
    assert [r["pos"] for r in toks] == [1, 2, 3]
    assert " ".join(r["word"] for r in toks) == "one two three"


def test_count_lines_skip_malformed(spark):
    df = _lines(spark, ["a\t2", "a\t-1", "notab", "b\t1.5", "c\t1e3", "d\t0x1f", "e\t1_0", "f\t",
                        "\tg", "h\t3\textra", " i \t +4 ", "j\t99999999999999999999"])
    parsed = ops.parse_count_lines(df)
    good = {(r["word"], r["n"]) for r in parsed.where("valid").collect()}
    assert good == {("a", 2), ("a", -1), ("i ", 4)}
    merged = {r["word"]: r["n"] for r in ops.merge_counts(parsed.where("valid")).collect()}
    assert merged == {"a": 1, "i ": 4}


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "line_id long, value string")
    assert ops.word_count(df).count() == 0
    assert ops.merge_counts(ops.parse_count_lines(df).where("valid")).count() == 0


def test_written_counts_round_trip_sorted(spark, small_dir, tmp_path):
    lines = plans.read_table(spark, small_dir, "corpus_lines")
    counts = ops.word_count(lines)
    out = write_word_counts(counts.repartition(3), str(tmp_path / "wc"))
    back = read_word_counts(spark, out)
    assert sorted(back.collect()) == sorted(counts.collect())
    for part in (tmp_path / "wc").glob("part-*"):
        words = [line.split("\t")[0] for line in part.read_text(encoding="utf-8").splitlines()]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_counts_add_up_to_tokens(spark, small_dir):
    lines = plans.read_table(spark, small_dir, "corpus_lines")
    total = lines.select(F.sum(F.size(F.split("value", "[ \\t\\n\\r\\f\\x0B]+")))).first()[0]
    assert ops.word_count(lines).agg(F.sum("n")).first()[0] == ops.tokenize(lines).count()
    assert total >= ops.tokenize(lines).count()


def test_top_words_keeps_ties(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 1)], "word string, n long")
    got = {(r["word"], r["rank"]) for r in ops.top_words(counts, 2).collect()}
    assert got == {("a", 1), ("b", 2), ("c", 2)}


def test_distinct_estimate_within_five_percent(spark, sf_dir):
    lines = plans.read_table(spark, sf_dir, "corpus_lines")
    exact = {r["path"]: r["d"] for r in ops.word_count_by(lines, "path").groupBy("path")
             .agg(F.count(F.lit(1)).alias("d")).collect()}
    for r in ops.approx_distinct_words(lines).collect():
        if exact.get(r["path"]):
            assert abs(r["distinct_est"] - exact[r["path"]]) <= 0.05 * exact[r["path"]]
        else:
            assert r["distinct_est"] == 0 and r["tokens"] == 0


def test_heavy_words_are_exactly_those_over_threshold(spark, small_dir):
    lines = plans.read_table(spark, small_dir, "corpus_lines")
    counts = {r["word"]: r["n"] for r in ops.word_count(lines).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["share_est"] for r in ops.heavy_words(lines, 0.001).collect()}
    assert set(got) == {w for w, n in counts.items() if n / total >= 0.001}
    assert all(abs(got[w] - counts[w] / total) < 1e-12 for w in got)


def test_stream_restart_neither_loses_nor_recounts(spark, tmp_path):
    from sparkloom.streaming.wordcount import counts_table, start_word_count_stream

    src = tmp_path / "src"
    rows = [(i, f"f{i % 3}", i, v) for i, v in enumerate(["a b", "b c", "", "a a", "c  d"])]
    schema = "line_id long, path string, line_no long, value string"
    spark.createDataFrame(rows[:2], schema).write.parquet(str(src / "b1"))
    table, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    start_word_count_stream(spark, str(src / "b1"), table, ckpt).awaitTermination()
    first = {r["word"]: r["n"] for r in counts_table(spark, table).collect()}
    assert first == {"a": 1, "b": 2, "c": 1}
    # New files arrive in the watched folder; a restart from the checkpoint adds only them.
    spark.createDataFrame(rows[2:], schema).write.mode("append").parquet(str(src / "b1"))
    start_word_count_stream(spark, str(src / "b1"), table, ckpt).awaitTermination()
    start_word_count_stream(spark, str(src / "b1"), table, ckpt).awaitTermination()
    final = {r["word"]: r["n"] for r in counts_table(spark, table).collect()}
    assert final == {"a": 3, "b": 2, "c": 2, "d": 1}
