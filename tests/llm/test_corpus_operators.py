"""Corpus operators on small tables made up for the tests, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkloom.llm import (bitsliced_search, bpe, chunk_recipes, language_id, length_buckets, license_scan, ngram_join,
                           passage_chains, quality_rules, toxicity)
from sparkloom.operators.components import component_labels
from sparkloom.sources.tables import table_path

DOCS = "doc_id long, text string"
#: Null, empty and blank texts, and words that are few, odd or very many.
ODD = [None, "", " \n\t ", "one", "Two words", "é ß 漢字 \U0001f600", "12 !!", "x" * 30_000, "ha " * 20_000]


def prose(rng: random.Random, n: int, words: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(words, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Originals, edited copies, documents that share a passage, exact copies and odd texts."""
    rng = random.Random(5)
    texts: list[str | None] = []
    shared = prose(rng, 70)
    for _ in range(25):
        base = prose(rng, rng.randint(20, 200))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [" ".join(prose(rng, 60) + shared + prose(rng, 40)) for _ in range(6)]
    texts += ODD + ["Two  words", None, texts[0], texts[0]]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, DOCS).withColumn("n", F.lit(1)).withColumn("label", F.lit("x")).repartition(3)


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_components_match_all_pairs(corpus, monkeypatch):
    rows, docs = corpus
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 3)
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if both and 100 * both >= 75 * either and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.jaccard_components(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_overlap_bound_never_too_low():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 300, rng.integers(1, 200)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                for _ in range(2))
        x, y = (np.frombuffer(ngram_join._bitmap(v), np.uint8) for v in (a, b))
        assert ngram_join.overlap_bound(x, y, len(a), len(b)) >= len(np.intersect1d(a, b))


@pytest.mark.parametrize("tile_rows", [20, 2048])
def test_components_of_loose_families(spark, monkeypatch, tile_rows):
    """Chains of edits around common passages: many texts just link, and many just don't."""
    monkeypatch.setattr(ngram_join, "TILE_ROWS", tile_rows)
    rng = random.Random(11)
    texts = []
    for _ in range(3):
        passage = prose(rng, 40)
        texts += [" ".join(passage + prose(rng, rng.randint(5, 25))) for _ in range(40)]
        line = passage + prose(rng, 20)
        for _ in range(40):
            line = list(line)
            line[rng.randrange(len(line))] = prose(rng, 1)[0]
            texts.append(" ".join(line))
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.jaccard_components(docs).collect()}
    assert got == dict(enumerate(root))
    assert len(texts) / 4 < len(set(root)) < len(texts)


def test_component_labels_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["label"] for r in component_labels(links, "a", "b").collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_exact_copies(corpus):
    rows, docs = corpus
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in chunk_recipes.exact_copies(docs).collect()} == want
    assert "Python" not in chunk_recipes.exact_copies(docs)._jdf.queryExecution().toString()


def test_only_copies_are_dropped(spark):
    rows = [(1, "a b"), (1, "a  b"), (1, "a b"), (2, "a b"), (2, "other"), (3, "c"), (None, "c"), (None, "d"), (None, "d"),
            (4, None), (5, "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    left = [(r["doc_id"], " ".join((r["text"] or "").split())) for r in corpus_pipeline.drop_exact_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, "a b"), (2, "other"), (3, "c"), (None, "d"), (4, "")], key=str)


def test_copies_go_whatever_the_columns_are_called(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x", True, 1), (2, "a", 6, "y", False, 2), (2, "b", 7, "z", None, 3)],
                                 DOCS + ", copy_id int, copy_digest string, one_stays boolean, kept int")
    left = chunk_recipes.without_copies(docs)
    assert left.columns == docs.columns and sorted(r["copy_id"] for r in left.collect()) == [5, 7]


def test_signs_are_no_letters():
    assert not any(map(language_id.has_letter, [None, "", "² ½ ①", "12 _ !?"]))
    assert all(map(language_id.has_letter, ["² a", "漢", "é", "ª"]))


def test_repeated_passages_are_found_and_cut(corpus):
    rows, docs = corpus
    texts = dict(rows)
    found = passage_chains.repeated_passages(docs)
    spans: dict[int, set] = {}
    for r in found.collect():
        assert r["other_id"] < r["doc_id"] and r["n_words"] >= 50
        spans.setdefault(r["doc_id"], set()).update(range(r["first_word"], r["first_word"] + r["n_words"]))
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        words = (texts[i] or "").lower().split()
        for p in range(len(words) - 49):
            run = tuple(words[p: p + 50])
            if first.setdefault(run, i) != i:
                assert set(range(p, p + 50)) <= spans[i], (i, p)
    left = {r["doc_id"]: r["text"] for r in passage_chains.without_passages(docs, found).collect()}
    assert left.keys() == texts.keys()
    for i, t in texts.items():
        kept = [w for p, w in enumerate((t or "").split()) if p not in spans.get(i, ())]
        assert (left[i] or "").split() == kept and (i in spans or left[i] == t)


def test_passages_with_edits(spark):
    rng = random.Random(8)
    passage = prose(rng, 90)
    edited = [w if i % 15 else "changed" for i, w in enumerate(passage)]
    del edited[40]
    docs = spark.createDataFrame([(1, " ".join(prose(rng, 30) + passage)), (2, " ".join(prose(rng, 50) + edited + prose(rng, 9))),
                                  (3, " ".join(prose(rng, 200)))], DOCS)
    rows = passage_chains.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in rows} == {2} and max(r["n_words"] for r in rows) >= 80


def test_short_passages_with_many_edits(spark):
    rng, rows = random.Random(4), []
    for i in range(200):
        passage = [f"w{n}" for n in rng.choices(range(5000), k=60)]
        edited = list(passage)
        for at in rng.sample(range(60), 9 + i % 4):
            edited[at] = "changed"
        rows += [(2 * i, " ".join(prose(rng, 30) + passage + prose(rng, 30))),
                 (2 * i + 1, " ".join(prose(rng, 50) + edited + prose(rng, 20)))]
    found = passage_chains.repeated_passages(spark.createDataFrame(rows, DOCS))
    assert found.where("doc_id = other_id + 1").select("doc_id").distinct().count() >= 195


def test_passage_whose_parts_stand_in_smaller_documents(spark):
    rng = random.Random(17)
    whole = prose(rng, 60)
    texts = [whole[:30], whole[30:], whole[:34], whole[26:], whole, whole]
    docs = spark.createDataFrame([(i, " ".join(prose(rng, 40) + t + prose(rng, 40))) for i, t in enumerate(texts)], DOCS)
    found = {(r["doc_id"], r["other_id"], r["first_word"], r["n_words"])
             for r in passage_chains.repeated_passages(docs).collect()}
    assert found == {(5, 4, 40, 60)}


def test_two_passages_in_one_pair_of_documents(spark):
    rng = random.Random(21)
    one, two, three = prose(rng, 60), prose(rng, 60), prose(rng, 120)
    docs = spark.createDataFrame(
        [(1, " ".join(one + prose(rng, 60) + two)), (2, " ".join(one + prose(rng, 60) + two)),
         (3, " ".join(three)), (4, " ".join(three[:60] + prose(rng, 70) + three[60:]))], DOCS)
    found = sorted((r["doc_id"], r["first_word"], r["n_words"]) for r in passage_chains.repeated_passages(docs).collect())
    assert found == [(2, 0, 60), (2, 120, 60), (4, 0, 60), (4, 130, 60)]


def test_packing(corpus):
    _, docs = corpus
    rows = length_buckets.pack(docs, batch_tokens=500, buckets=4).collect()
    assert len(rows) == docs.count()
    batches: dict[int, list] = {}
    for r in rows:
        if r["n_tokens"]:
            assert r["n_tokens"] <= r["bucket_length"]
            batches.setdefault(r["batch"], []).append(r)
        else:
            assert r["batch"] is None
    assert sorted(batches) == list(range(len(batches)))
    for b in batches.values():
        assert len({r["bucket_length"] for r in b}) == 1 and sorted(r["slot"] for r in b) == list(range(len(b)))
        assert len(b) == 1 or len(b) * b[0]["bucket_length"] <= 500


def test_bucket_limits_are_optimal():
    rng = np.random.default_rng(2)
    for _ in range(30):
        lengths = np.unique(rng.integers(1, 60, 8))
        counts = rng.integers(1, 20, len(lengths))
        cost = lambda limits: sum(c * min(x for x in limits if x >= n) for n, c in zip(lengths, counts))
        best = min(cost((*some, lengths[-1])) for k in range(3) for some in itertools.combinations(lengths[:-1], k))
        assert cost(length_buckets.best_limits(lengths, counts, 3).tolist()) == best


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 9)).tolist() + [[0.5] * 9] * 12
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 9), (902, [float("nan")] * 9), (903, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    q = np.floor(256 * np.array(vectors)).astype(int)
    want = []
    for i in range(0, len(vectors), 20):
        order = sorted((-int(q[i] @ q[j]), j) for j in range(len(vectors)) if j != i)[:5]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(order, 1)]
    got = bitsliced_search.top_k(table, table.where("vec_id % 20 = 0"))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_bpe_matches_the_library(corpus):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, model = tokenizers.Tokenizer.from_file(path), bpe.BpeModel.load(path)
    rows, docs = corpus
    more = [(1000, "It's<|endoftext|> ΑΣ\x1cx\x85y don't É É 3.14"), (1001, "ab" * 400)]
    docs = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(more, DOCS))
    for r in bpe.decode(bpe.encode(docs, model), model).collect():
        want = library.encode(dict(rows + more)[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == want and r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, "Some text.\nReleased under the MIT licence - no: Released under the MIT License. End"),
                                  (2, "the work is under way and the terms of it are free of charge"), (3, None), (4, ""),
                                  (5, "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0!")], DOCS)
    got = {(r["doc_id"], r["license"]) for r in license_scan.license_notices(docs).where("dice = 1").collect()}
    assert got == {(1, "MIT"), (5, "Apache-2.0")}


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
           "later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
           "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
           "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
           "with the distribution. ")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission. ")
    disclaimer = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES"
    cases = [("GPL-2.0", gnu.format("General", 2)), ("GPL-3.0", gnu.format("General", 3)),
             ("LGPL-2.1", gnu.format("Lesser General", "2.1").replace("program", "library")),
             ("LGPL-3.0", gnu.format("Lesser General", 3)), ("AGPL-3.0", gnu.format("Affero General", 3)),
             ("BSD-2-Clause", bsd + disclaimer), ("BSD-3-Clause", bsd + third + disclaimer),
             ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
             ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                                 "International License."), *license_scan.NOTICES]
    docs = spark.createDataFrame([(i, f"Some words before. {text} And some after it.") for i, (_, text) in enumerate(cases)], DOCS)
    got = sorted((r["doc_id"], r["license"]) for r in license_scan.license_notices(docs).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(cases)]


def test_license_notice_between_comment_words(spark):
    notice = next(text for name, text in license_scan.NOTICES if name == "MIT" and len(text) > 200).split()
    rows = [(n, "start " + " ".join(("dnl " if i % n == 0 else "") + w for i, w in enumerate(notice)) + " end of it")
            for n in range(11, 17)]
    got = license_scan.license_notices(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(n, "MIT") for n, _ in rows]


def test_classifiers_learn_and_score_odd_texts(spark):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        words, bad = prose(rng, rng.randint(20, 60), "abcdefgh" if i % 4 else "stuvwxyz"), i % 2
        # An invented insult marks the texts of the second class.
        rows.append((i, " ".join(words[:5] + ["zorgblat"] * bad + words[5:]) + " ###" * 9 * (i % 3 == 0), bad, int(i % 3 != 0),
                     "aa" if i % 4 else "bb"))
    table = spark.createDataFrame(rows, DOCS + ", toxic int, quality int, lang string")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    odd = spark.createDataFrame(list(enumerate(ODD)), DOCS)
    truth = {r[0]: r for r in rows}
    for module, at in ((toxicity, 2), (quality_rules, 3)):
        model = module.fit(train)
        assert sum((r["score"] >= 0.5) == truth[r["doc_id"]][at] for r in module.score(test, model).collect()) >= 95
        assert all(0 <= r["score"] <= 1 for r in module.score(odd, model).collect())
        assert module.score(odd, module.fit(train.limit(0))).where("score = 0.5").count() == len(ODD)
    model = language_id.fit(train)
    assert sum(r["lang_pred"] == truth[r["doc_id"]][4] for r in language_id.predict(test, model).collect()) >= 98
    unknown = {r["doc_id"] for r in language_id.predict(odd, model).where("lang_pred = 'und'").collect()}
    assert unknown == {0, 1, 2, 6}


def test_texts_of_no_learned_language_are_rejected(spark, sf_dir):
    table = spark.read.parquet(table_path(sf_dir, "documents"))
    model, rng = language_id.fit(table), random.Random(6)
    # Gibberish made up for the test, and a Finnish sentence.
    strange = ["".join(rng.choices(string.ascii_lowercase, k=300)), " ".join(prose(rng, 60, string.ascii_lowercase)),
               base64.b64encode(rng.randbytes(300)).decode(),
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
               "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä."]
    assert language_id.predict(spark.createDataFrame(list(enumerate(strange)), DOCS), model).where("accepted").count() == 0
    short = table.select("doc_id", F.regexp_extract("text", "^([A-Za-z]+ ){5}", 0).alias("text")).where("text != ''")
    assert short.count() > 100
    for texts in (short, table.where("text rlike '[a-z]'")):
        assert language_id.predict(texts, model).where("not accepted").count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for job in (ngram_join.jaccard_components, chunk_recipes.exact_copies, passage_chains.repeated_passages,
                length_buckets.pack, license_scan.license_notices):
        assert job(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert bitsliced_search.top_k(vectors, vectors).count() == 0


def test_links_of_a_tile_are_fewer_than_its_documents():
    """Sixty texts that all link each other give a link for each but one, not one for each pair."""
    sets = [np.arange(200, dtype=np.uint64) * np.uint64(7) for _ in range(60)]
    for i, items in enumerate(sets):
        items[-1] = 10_000 + i
    table = pa.table({"id": range(60), "label": range(60), "items": pa.array([x.tobytes() for x in sets], pa.binary())})
    links = ngram_join._tile_links(75)(table)
    assert len(links) == 59
    assert set(links["a"].to_pylist() + links["b"].to_pylist()) == set(range(60))


@pytest.mark.parametrize("shingles", [50, 2_000_000])
def test_texts_around_the_limit(spark, monkeypatch, shingles):
    """Edited copies of one text of which few pairs link, compared in one piece and in several."""
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", shingles)
    rng = random.Random(5)
    base, texts = prose(rng, 60), []
    for i in range(24):
        words = list(base)
        for j in rng.sample(range(60), 1 + i % 3):
            words[j] = f"edit{i}x{j}"
        texts.append(" ".join(words))
    sets, root = [shingle_set(t) for t in texts], list(range(24))
    for a, b in itertools.combinations(range(24), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    got = ngram_join.jaccard_components(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(root))
