"""Gradient descent against a NumPy replay, and classifiers that learn and reload."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from sparkloom.operators import models as mops
from sparkloom.plans import models as mplans
from sparkloom.sources.versions import read_latest

SAMPLES = "line_id long, features array<double>, label int"


def _replay(x, y, ids, steps, fraction=None):
    w = np.zeros(x.shape[1])
    weights, costs, sizes = [], [], []
    for t in range(steps + 1):
        p = 1 / (1 + np.exp(-(x @ w)))
        weights.append(w.copy())
        costs.append(np.abs(y - p).sum())
        if t == steps:
            break
        if fraction is None:
            m = np.ones(len(y), bool)
        else:
            m = np.array([int(hashlib.md5(f"10:{t}:{i}".encode()).hexdigest()[:8], 16) % 1000 < 1000 * fraction
                          for i in ids])
        sizes.append(int(m.sum()))
        g = ((p - y)[:, None] * x)[m].mean(axis=0) if m.any() else np.zeros(x.shape[1])
        w = w - 0.1 * 0.98 ** t * g
    return weights, costs, sizes


def test_label_values_survive_index_mapping(spark):
    train = spark.createDataFrame([(1, "d", [9.0, 0.0], 1), (2, "d", [0.0, 9.0], 5)],
                                  "sample_id long, dataset string, features array<double>, label int")
    for found in (mops.predict(mops.fit("tree", train), train), mops.predict_naive_bayes(mops.fit_naive_bayes(train), train)):
        assert {r["sample_id"]: r["prediction"] for r in found.collect()} == {1: 1, 2: 5}


def test_models_learn(spark, sf_dir):
    split, _ = mplans.split_labelled(spark, sf_dir)
    test_rows = split.where("is_test")
    majority = {r["dataset"]: r["share"] for r in test_rows.groupBy("dataset", "label").count()
                .groupBy("dataset").agg((F.max("count") / F.sum("count")).alias("share")).collect()}
    for kind in ("logistic", "tree", "forest"):
        for r in mplans.train(spark, sf_dir, kind):
            assert r["accuracy"] > majority[r["dataset"]], (kind, r)


def test_forest_predicts_the_class_with_most_tree_votes(spark, small_dir, tmp_path):
    folder = str(tmp_path / "forest")
    predicted = {r["sample_id"]: r["prediction"] for r in mplans.predict_forest(spark, small_dir, folder).collect()}
    clean = mplans.sample_tables(spark, small_dir).features
    for r in mplans.train(spark, small_dir, "forest", folder):
        fitted = mops.load("forest", r["folder"], spark)
        for row in clean.where(F.col("dataset") == r["dataset"]).limit(40).collect():
            votes = [int(t.predict(Vectors.dense(row["features"]))) for t in fitted.model.trees]
            best = min(set(votes), key=lambda c: (-votes.count(c), c))
            assert predicted[row["sample_id"]] == fitted.labels[best]


def test_reloaded_models_predict_the_same(spark, small_dir, tmp_path):
    split, _ = mplans.split_labelled(spark, small_dir)
    split = split.cache()
    for kind in mops.ESTIMATORS:
        for dataset in ("petal", "glyph"):
            part = split.where(F.col("dataset") == dataset)
            fitted = mops.fit(kind, part.where(~F.col("is_test")))
            folder = mops.save(fitted, str(tmp_path / kind / dataset))
            before = mops.predict(fitted, part).select("sample_id", "prediction").collect()
            after = mops.predict(mops.load(kind, folder, spark), part).select("sample_id", "prediction").collect()
            assert sorted(before) == sorted(after)


def test_described_trees_are_well_formed(spark, small_dir):
    nodes = mplans.describe_trees(spark, small_dir).collect()
    trees = {}
    for r in nodes:
        trees.setdefault((r["model"], r["dataset"], r["tree_id"]), []).append(r)
    assert {k[0] for k in trees} == {"tree", "forest"}
    assert sum(1 for k in trees if k[0] == "forest") == 5 * sum(1 for k in trees if k[0] == "tree")
    for rows in trees.values():
        ids = {r["node_id"] for r in rows}
        leaves = [r for r in rows if r["is_leaf"]]
        splits = [r for r in rows if not r["is_leaf"]]
        assert len(ids) == len(rows) and len(leaves) == len(splits) + 1
        assert all(r["left_child"] in ids and r["right_child"] in ids for r in splits)
        assert all(r["feature"] is not None and (r["threshold"] is None) != (r["left_categories"] is None) for r in splits)
        assert all(r["prediction"] is not None for r in leaves)


def test_training_settings_and_folder_are_the_callers(spark, small_dir, tmp_path):
    from sparkloom.operators import models as model_ops
    from sparkloom.plans import models as model_plans

    folder = str(tmp_path / "forests")
    rows = model_plans.train(spark, small_dir, "forest", folder, trees=3, seed=4)
    assert {len(model_ops.load("forest", r["folder"], spark).model.trees) for r in rows if r["folder"]} == {3}
    found = {r["dataset"] for r in model_plans.predict_forest(spark, small_dir, folder).select("dataset").distinct().collect()}
    assert found == {r["dataset"] for r in rows if r["folder"]}


def test_trees_split_on_sets_of_categories(spark, tmp_path):
    # Healthy are the trees of growers without order in the alphabet, and those without a grower.
    growers, healthy = ["ann", "bob", "cy", "dee", None, "eve"], {"ann", "dee", None}
    rows = [(i, growers[i % 6], float(i % 5), int(growers[i % 6] in healthy)) for i in range(300)]
    train = spark.createDataFrame(rows, "id long, grower string, height double, label int")
    fitted = mops.fit("tree", train, ["height"], ["grower"], depth=1)
    folder = mops.save(fitted, str(tmp_path / "tree"))
    loaded = mops.load("tree", folder, spark, mixed=True)
    assert mops.accuracy(mops.predict(loaded, train)).first()["accuracy"] == 1
    split = mops.tree_nodes(spark, "tree", folder, mixed=True).where("not is_leaf").first()
    assert split["feature"] == 1 and split["threshold"] is None
    assert set(split["left_categories"]) - {"(other)"} in ({"ann", "dee", None}, {"bob", "cy", "eve"})
    unseen = spark.createDataFrame([(1, "zoe", 2.0, 0)], train.schema)
    assert mops.predict(loaded, unseen).first()["prediction"] in (0, 1)


def test_categories_help_on_the_orchard(spark, sf_dir, tmp_path):
    got = {r["model"]: r for r in mplans.train_categorical_trees(spark, sf_dir, str(tmp_path / "orchard")).collect()}
    test_rows = mplans.read_table(spark, sf_dir, "orchard_trees").where(mplans.is_test("tree_id")).where("height > 0 and moisture > 0")
    majority = test_rows.agg(F.greatest(F.avg("healthy"), 1 - F.avg("healthy"))).first()[0]
    assert set(got) == {"tree", "forest"} and all(r["accuracy"] > majority for r in got.values())


def test_repeated_holdout(spark, small_dir):
    rows = mplans.repeat_holdout(spark, small_dir, (11, 10)).collect()
    assert len(rows) == 24
    for r in rows:
        same = [x["accuracy"] for x in rows if (x["dataset"], x["model"]) == (r["dataset"], r["model"])]
        assert np.isclose(r["mean_accuracy"], np.mean(same)) and np.isclose(r["spread"], max(same) - min(same))
    compared = {(r["dataset"], r["model"]): r["accuracy"] for r in mplans.compare_classifiers(spark, small_dir).collect()}
    assert all(compared[r["dataset"], r["model"]] == r["accuracy"] for r in rows if r["seed"] == 10) and len(compared) == 15


def test_tuned_classifiers(spark, small_dir, tmp_path):
    rows = mplans.tune_classifiers(spark, small_dir, str(tmp_path), {"logistic": ("iterations", (12, 1))}, folds=2).collect()
    assert len({(r["dataset"], r["setting"]) for r in rows}) == len(rows) > 0
    for dataset in {r["dataset"] for r in rows}:
        tried = [r for r in rows if r["dataset"] == dataset]
        chosen, = (r for r in tried if r["chosen"])
        assert chosen["cv_accuracy"] == max(r["cv_accuracy"] for r in tried) and chosen["test_accuracy"] is not None
        assert all(r["test_accuracy"] is None for r in tried if not r["chosen"])
    saved = [r["folder"] for r in read_latest(spark, str(tmp_path)).where("chosen").collect()]
    assert len(saved) == len(rows) / 2 and all(mops.load("logistic", folder, spark).labels for folder in saved)
