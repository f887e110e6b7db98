"""Source mixing, hard negatives and spelling variants on small made-up tables, against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkloom.llm import hard_negatives, source_mixing, spelling_variants

SOURCED = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def sourced(spark):
    """One source holds most words, one very long text is most of its source, and one source is null."""
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 80), rng.choice("aaaaaabcd")) for i in range(400)]
    rows += [(900, "x " * 3_000, "b"), (901, None, "a"), (902, " \n", "e"), (903, "y " * 40, None), (904, "", None),
             (5, rows[5][1], rows[5][2]), (None, "z z z", "é")]
    return rows, spark.createDataFrame(rows, SOURCED).withColumn("size", F.lit("clash")).withColumn("row", F.lit(0))


def shared_out(sizes: dict) -> dict:
    """Targets by handing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, target = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in target]
        each = (total - sum(target.values())) / (sum(weight[s] for s in rest) or 1)
        over = [s for s in rest if weight[s] * each >= 2 * sizes[s]]
        if not over:
            return target | {s: weight[s] * each for s in rest}
        target |= {s: 2 * sizes[s] for s in over}


def test_sources_meet_their_targets(sourced):
    rows, docs = sourced
    sizes: Counter = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = shared_out(sizes)
    sized = source_mixing.sized_documents(docs)
    targets = {r["source"]: r["target"] for r in source_mixing.source_targets(sized).collect()}
    assert targets == pytest.approx(want)
    got = source_mixing.mixed_shares(docs, block_words=50, shard_words=700).collect()
    assert sorted((str(r["doc_id"]), r["size"]) for r in got) == sorted((str(i), len((t or "").split())) for i, t, _ in rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    taken: Counter = Counter()
    for r in got:
        taken[round(r["target"], 6), r["source_size"]] += r["taken"]
    for source, size in sizes.items():
        assert abs(taken[round(want[source], 6), size] - want[source]) <= 0.5
    again = source_mixing.mixed_shares(docs.repartition(5), block_words=50, shard_words=700).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_no_word_is_drawn_twice_in_one_use(sourced):
    _, docs = sourced
    sized = source_mixing.sized_documents(docs)
    rows = source_mixing.mix(sized, source_mixing.source_targets(sized), block_words=50, shard_words=700).collect()
    words = [(r["row"], r["use"], w) for r in rows for w in range(r["first_word"], r["first_word"] + r["n_words"])]
    assert len(words) == len(set(words))
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert len(shards) > 10
    for part in shards.values():
        assert sorted(r["position"] for r in part) == list(range(len(part)))
        assert sum(r["n_words"] for r in part) < 1_500


@pytest.mark.parametrize("shards", [1, 2, 7, 600])
def test_quotas_are_exact_at_every_shard(spark, shards):
    quotas = {0: 3000, 1: 0, 2: 500, 3: 7}
    rows = source_mixing.shard_quotas(spark.createDataFrame(list(quotas.items()), "number int, quota long"), shards).collect()
    sizes = Counter()
    for number, quota in quotas.items():
        part = sorted((r["shard"], r["first"], r["quota"]) for r in rows if r["number"] == number)
        assert len(part) == shards
        at = 0
        for shard, first, n in part:
            assert first == at and n >= 0
            at, sizes[shard] = at + n, sizes[shard] + n
        assert at == quota
    assert max(sizes.values()) - min(sizes.values()) <= 2


@pytest.mark.parametrize("total, good, drawn", [(40, 13, 9), (1000, 990, 500), (10 ** 6, 3, 500_000), (50, 50, 20), (9, 0, 4)])
def test_hypergeometric_draws(spark, total, good, drawn):
    n = 4000
    value = source_mixing.hypergeometric(F.lit(total), F.lit(good), F.lit(drawn), (F.col("id") + 0.5) / n)
    got = np.array([r[0] for r in spark.range(n).select(value).collect()])
    share = good / total
    assert got.min() >= max(0, drawn - total + good) and got.max() <= min(good, drawn)
    assert got.mean() == pytest.approx(drawn * share, abs=0.02)
    assert got.var() == pytest.approx(drawn * share * (1 - share) * (total - drawn) / (total - 1), rel=0.02, abs=0.01)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    for name, value in (("BLOCK_ROWS", 150), ("QUERY_ROWS", 7), ("LEAF_ROWS", 8), ("FANOUT", 4)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 6))
    vectors = [*(centres[rng.integers(5, size=350)] + rng.normal(scale=0.4, size=(350, 6))), *[np.full(6, 0.5)] * 25, np.zeros(6)]
    labels = rng.integers(0, 3, len(vectors)).tolist()
    odd = [(900, 1, None), (901, 1, [None] * 6), (910, 2, [float("nan")] * 6), (920, 1, []), (930, None, [1.0] * 6), (940, 1, [1e300] * 6)]
    table = spark.createDataFrame([(i, y, v.tolist()) for i, (y, v) in enumerate(zip(labels, vectors))] + odd,
                                  "vec_id long, label int, embedding array<double>").withColumn("block", F.lit("clash"))
    q, want = np.floor(256 * np.array(vectors)).astype(int), []
    for a in range(0, len(vectors), 10):
        score = q @ q[a]
        order = sorted((j for j in range(len(vectors)) if j != a), key=lambda j: (-score[j], j))
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            want += [(a, p, rank, j, score[p], score[j]) for rank, j in enumerate(fit[:10], 1)]
    got = hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_cover_tree_bounds_and_skips():
    rng = np.random.default_rng(8)
    rows = np.floor(256 * (np.repeat(rng.normal(size=(40, 16)), 100, 0) + rng.normal(scale=0.02, size=(4000, 16))))
    tree = hard_negatives.CoverTree.build(np.arange(4000), np.zeros(4000, int), rows)
    q = rows[7]
    low, high = tree.bounds(q)
    for node in range(len(low)):
        score = tree.rows[tree.first[node]: tree.last[node]] @ q
        assert low[node] <= score.min() and score.max() <= high[node]
    search = hard_negatives.Search(tree, 7, 0, q, True)
    search.best(5, -(1 << 62), 1 << 62)
    assert 0 < len(search.leaves) < sum(not c for c in tree.children)


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_forms_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 50)
    rng = random.Random(12)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(300)] + ["aaaaa", "aaaaaa", "aaaaaaa", "Zürich", "zurich"]
    texts = [" ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=40)) + "-x1"
             for _ in range(150)] + [None, "", "Ünder 漢字 under" * 3, "ab" * 4_000]
    count: Counter = Counter()
    for t in texts:
        count.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    count = Counter({w: n for w, n in count.items() if n >= 3 and len(w) >= 5})
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    form = {w: min(near[w], key=lambda x: (-count[x], x)) for w in count if near[w]}
    form = {w: f for w, f in form.items() if count[f] >= 2 * count[w]}
    want = set()
    for w, n in count.items():
        root = w
        while root in form:
            root = form[root]
        want.add((w, form.get(w), root, n, len(near[w]), count[form[w]] if w in form else None))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", F.lit("clash"))
    for frequent in (0, 3, 16, 10 ** 6):
        monkeypatch.setattr(spelling_variants, "FREQUENT", frequent)
        assert {tuple(r) for r in spelling_variants.spelling_forms(docs).collect()} == want


def test_zones_hold_every_edit():
    rng = random.Random(2)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randint(5, 16)))
        frequent = {x + y for x in "abc" for y in "abc$" if rng.random() < 0.5}
        fronts, backs = spelling_variants.fronts_and_backs(spelling_variants.grams(word, frequent), len(word))
        found = spelling_variants.zones(fronts, backs)
        limits = dict(backs)
        assert set().union(*(range(f, limits[b]) for f, b in found)) == set(range(len(word)))
        assert all(0 <= b - f < spelling_variants.MOST_BETWEEN for f, b in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SOURCED)
    assert source_mixing.mixed_shares(docs).count() == 0
    assert source_mixing.mixed_shares(spark.createDataFrame([(1, None, "a")], SOURCED)).first()["taken"] == 0
    assert spelling_variants.spelling_forms(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(vectors, vectors).count() == 0
