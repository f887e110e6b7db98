"""Classifier jobs: fit per dataset on the seeded training part, save, reload,
predict, describe, and compare with k-nearest neighbours.

Training a kind of model saves one model per dataset and a report that says where each
lies. In a folder named by the caller it always fits anew and publishes the next version of
the report; without one, the folder is named for the content of the sample tables and the
settings, and what lies there is used again. The prediction and description jobs load the
newest models from a folder, in later sessions too, and train first where there are none.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkloom.functions.split import is_test, md5_bucket
from sparkloom.operators import models as ops
from sparkloom.plans.neighbors import knn_evaluate
from sparkloom.plans.samples import SEED, TEST_PERCENT, sample_tables, split_labelled
from sparkloom.session import checkpoint_dir, output_root, run_dir
from sparkloom.sources.tables import read_table, table_path
from sparkloom.sources.versions import fingerprint, latest_version, publish_version, read_latest

REPORT_SCHEMA = ("dataset string, model string, train_rows bigint, test_rows bigint, classes bigint, "
                 "accuracy double")
TUNING_SCHEMA = ("dataset string, model string, setting int, cv_accuracy double, chosen boolean, test_accuracy double, "
                 "folder string")
#: What tuning tries, by classifier.
TUNED = {"logistic": ("iterations", (10, 50)), "forest": ("trees", (5, 20))}
ORCHARD_SCHEMA = "model string, train_rows bigint, test_rows bigint, accuracy double"


def _folder_name(i: int, dataset: str) -> str:
    safe = "".join(ch if ch.isalnum() else "_" for ch in dataset)
    return f"{i:04d}-{safe}"


def _default_folder(spark: SparkSession, data_dir: str, kind: str, settings: dict, *tables: str) -> str:
    content = fingerprint(spark, *[table_path(data_dir, t) for t in tables])
    return f"{output_root(spark)}/models/{content}/{'-'.join([kind, *[f'{k}={v}' for k, v in sorted(settings.items())]])}"


def train(spark: SparkSession, data_dir: str, kind: str, folder: str | None = None, seed: int = SEED, **settings) -> list:
    """Rows of the report on ``kind``: one per dataset, with the ``folder`` of its saved model.

    Fits every dataset on the training part of the split with this ``seed``, saves the models
    and scores the test parts with the reloaded models. ``settings`` go to the classifier.
    """
    root = folder or _default_folder(spark, data_dir, kind, {"split": seed, **settings}, "feature_rows", "target_rows")
    if folder or latest_version(spark, root) is None:
        report = _fit_all(spark, data_dir, kind, f"{root}/fit-{uuid.uuid4().hex}", seed, settings)
        publish_version(spark.createDataFrame(report, f"{REPORT_SCHEMA}, folder string").coalesce(1), root)
    return sorted(read_latest(spark, root).collect(), key=lambda r: r["dataset"])


def _fit_all(spark: SparkSession, data_dir: str, kind: str, root: str, seed: int, settings: dict) -> list[tuple]:
    split, _ = split_labelled(spark, data_dir, seed=seed)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["dataset"]: r for r in split.groupBy("dataset").agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
        F.count(F.when(F.col("is_test"), 1)).alias("test_rows")).collect()}
    report = []
    for i, dataset in enumerate(sorted(sizes)):
        part = split.where(F.col("dataset") == dataset)
        train_part, test_part = part.where(~F.col("is_test")), part.where(F.col("is_test"))
        n_train, n_test = sizes[dataset]["train_rows"], sizes[dataset]["test_rows"]
        if n_train == 0:
            report.append((dataset, kind, n_train, n_test, 0, None, None))
            continue
        fitted = ops.fit(kind, train_part, **settings)
        saved = ops.save(fitted, f"{root}/{_folder_name(i, dataset)}")
        acc = ops.accuracy(ops.predict(ops.load(kind, saved, spark), test_part)).first()["accuracy"] if n_test else None
        report.append((dataset, kind, n_train, n_test, len(fitted.labels), acc, saved))
    split.unpersist()
    return report


def _saved(spark: SparkSession, data_dir: str, kind: str, folder: str | None = None) -> list[tuple]:
    """``(dataset, folder, accuracy)`` of the models of a kind."""
    there = folder and latest_version(spark, folder)
    rows = read_latest(spark, folder).collect() if there else train(spark, data_dir, kind, folder)
    return sorted((r["dataset"], r["folder"], r["accuracy"]) for r in rows if r["folder"])


def _report(spark: SparkSession, data_dir: str, kind: str, folder: str | None, settings: dict) -> DataFrame:
    return spark.createDataFrame([r[:6] for r in train(spark, data_dir, kind, folder, **settings)], REPORT_SCHEMA)


def train_logistic_model(spark: SparkSession, data_dir: str, folder: str | None = None, **settings) -> DataFrame:
    """Multinomial logistic regression (10 ``iterations``, no intercept) per dataset."""
    return _report(spark, data_dir, "logistic", folder, settings)


def train_tree_model(spark: SparkSession, data_dir: str, folder: str | None = None, **settings) -> DataFrame:
    """Gini decision tree (``depth`` 5, 32 bins) per dataset."""
    return _report(spark, data_dir, "tree", folder, settings)


def train_forest_model(spark: SparkSession, data_dir: str, folder: str | None = None, **settings) -> DataFrame:
    """Seeded forest of 5 Gini ``trees`` (``depth`` 4, square-root feature share) per dataset."""
    return _report(spark, data_dir, "forest", folder, settings)


def train_naive_bayes_model(spark: SparkSession, data_dir: str, folder: str | None = None, seed: int = SEED) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing for all datasets at once: log priors and
    log feature weights per class, and each dataset's hold-out accuracy. This table is the saved model."""
    root = folder or _default_folder(spark, data_dir, "naive_bayes", {"split": seed}, "feature_rows", "target_rows")
    if folder or latest_version(spark, root) is None:
        split, _ = split_labelled(spark, data_dir, materialize=True, seed=seed)
        parameters = ops.fit_naive_bayes(split.where("not is_test")).checkpoint()
        right = (F.col("prediction") == F.col("label")).cast("double")
        scores = (ops.predict_naive_bayes(parameters, split.where("is_test")).groupBy("dataset")
                  .agg(F.avg(right).alias("test_accuracy")))
        publish_version(parameters.join(scores, "dataset", "left").coalesce(1), root)
    return read_latest(spark, root)


def _predict(spark: SparkSession, data_dir: str, kind: str, folder: str | None = None) -> DataFrame:
    clean = sample_tables(spark, data_dir).features
    parts = []
    for dataset, saved, _ in _saved(spark, data_dir, kind, folder):
        loaded = ops.load(kind, saved, spark)
        rows = clean.where(F.col("dataset") == dataset)
        parts.append(ops.predict(loaded, rows).select("sample_id", "dataset", "prediction"))
    if not parts:
        return spark.createDataFrame([], "sample_id bigint, dataset string, prediction int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predict_logistic(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Class of every clean sample from its dataset's saved logistic model."""
    return _predict(spark, data_dir, "logistic", folder)


def predict_tree(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Class of every clean sample from its dataset's saved decision tree."""
    return _predict(spark, data_dir, "tree", folder)


def predict_forest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Class of every clean sample from its dataset's saved forest (majority of trees)."""
    return _predict(spark, data_dir, "forest", folder)


def predict_naive_bayes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Class of every clean sample from the saved naive Bayes model of its dataset."""
    there = folder and latest_version(spark, folder)
    parameters = read_latest(spark, folder) if there else train_naive_bayes_model(spark, data_dir, folder)
    found = ops.predict_naive_bayes(parameters.drop("test_accuracy"), sample_tables(spark, data_dir).features)
    return found.where("prediction is not null").select("sample_id", "dataset", "prediction")


ORCHARD_NUMBERS, ORCHARD_CATEGORIES = ["height", "moisture"], ["rootstock", "grower"]


def _train_orchard(spark: SparkSession, data_dir: str, folder: str | None, seed: int = SEED) -> list:
    """``model, train_rows, test_rows, accuracy, folder`` of a tree and a forest on the orchard trees."""
    root = folder or _default_folder(spark, data_dir, "orchard", {"split": seed}, "orchard_trees")
    if folder or latest_version(spark, root) is None:
        checkpoint_dir(spark)
        known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
        trees = (read_table(spark, data_dir, "orchard_trees").where(known("height") & known("moisture"))
                 .withColumnRenamed("healthy", "label").withColumn("is_test", is_test("tree_id", seed, TEST_PERCENT)).checkpoint())
        train_part, test_part = trees.where("not is_test"), trees.where("is_test")
        fitted_in, sizes, report = f"{root}/fit-{uuid.uuid4().hex}", (train_part.count(), test_part.count()), []
        for kind in ("tree", "forest") if sizes[0] else ():
            saved = ops.save(ops.fit(kind, train_part, ORCHARD_NUMBERS, ORCHARD_CATEGORIES), f"{fitted_in}/{kind}")
            accuracy = ops.accuracy(ops.predict(ops.load(kind, saved, spark, mixed=True), test_part)).first()["accuracy"]
            report.append((kind, *sizes, accuracy, saved))
        publish_version(spark.createDataFrame(report, f"{ORCHARD_SCHEMA}, folder string").coalesce(1), root)
    return read_latest(spark, root).collect()


def train_categorical_trees(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A decision tree and a forest of the orchard trees' health, from numbers and unordered text
    categories; both are saved and scored on the held-out part."""
    return spark.createDataFrame([r[:4] for r in _train_orchard(spark, data_dir, folder)], ORCHARD_SCHEMA)


def describe_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and leaf nodes of the saved decision trees and forests, one row per node."""
    saved = [(kind, dataset, folder, False) for kind in ("tree", "forest") for dataset, folder, _ in _saved(spark, data_dir, kind)]
    saved += [(r["model"], "orchard", r["folder"], True) for r in _train_orchard(spark, data_dir, None)]
    parts = [ops.tree_nodes(spark, kind, folder, mixed).select(F.lit(kind).alias("model"), F.lit(dataset).alias("dataset"), "*")
             for kind, dataset, folder, mixed in saved]
    return reduce(DataFrame.unionByName, parts)


def _naive_bayes_report(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    sizes = split_labelled(spark, data_dir, seed=seed)[0].groupBy("dataset").agg(
        F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if("is_test").alias("test_rows"))
    accuracy = train_naive_bayes_model(spark, data_dir, seed=seed).groupBy("dataset").agg(F.max("test_accuracy").alias("accuracy"))
    return sizes.join(accuracy, "dataset", "left").select("dataset", F.lit("naive_bayes").alias("model"), "train_rows", "test_rows", "accuracy")


def _holdout_report(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """``dataset, model, train_rows, test_rows, accuracy`` of the four trained classifiers under one split."""
    rows = [(r["dataset"], kind, r["train_rows"], r["test_rows"], r["accuracy"])
            for kind in ("logistic", "tree", "forest") for r in train(spark, data_dir, kind, seed=seed)]
    found = spark.createDataFrame(rows, "dataset string, model string, train_rows bigint, test_rows bigint, accuracy double")
    return found.unionByName(_naive_bayes_report(spark, data_dir, seed))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of every classifier on every dataset, one split for all."""
    knn = (knn_evaluate(spark, data_dir, metrics=("manhattan",))
           .select("dataset", F.lit("knn").alias("model"), "test_rows", "accuracy"))
    return _holdout_report(spark, data_dir, SEED).drop("train_rows").unionByName(knn)


def tune_classifiers(spark: SparkSession, data_dir: str, folder: str | None = None, candidates: dict | None = None,
                     folds: int = 3, seed: int = SEED) -> DataFrame:
    """Choose a setting of each classifier per dataset by cross-validation; save and score the choice.

    ``candidates`` gives ``{model: (setting, values)}``. Each training sample is predicted by a
    model that was fitted on the other folds; a sample's fold follows from the seed and its id.
    The best share of right predictions wins, ties going to the smaller value. The winner is
    fitted on the whole training part, saved, and scored on the test part after reloading. Test
    samples play no part in the choice. The report, with the ``folder`` of each saved model, is
    published as the next version in ``folder``.
    """
    root = folder or run_dir(spark, "tune_classifiers")
    fitted_in = f"{root}/fit-{uuid.uuid4().hex}"
    split, _ = split_labelled(spark, data_dir, materialize=True, seed=seed)
    split = split.withColumn("fold", md5_bucket("fold", seed, F.col("sample_id"), base=folds))
    filled: dict[str, list[int]] = {}
    for r in split.where("not is_test").select("dataset", "fold").distinct().collect():
        filled.setdefault(r["dataset"], []).append(r["fold"])
    report = []
    for i, dataset in enumerate(sorted(filled)):
        part = split.where(F.col("dataset") == dataset)
        train_part, test_part = part.where("not is_test"), part.where("is_test")
        for kind, (setting, values) in (candidates or TUNED).items():
            scores = {}
            for value in sorted(values) if len(filled[dataset]) > 1 else ():
                held_out = [ops.predict(ops.fit(kind, train_part.where(F.col("fold") != k), **{setting: value}),
                                        train_part.where(F.col("fold") == k)) for k in sorted(filled[dataset])]
                scores[value] = ops.accuracy(reduce(DataFrame.unionByName, held_out)).first()["accuracy"]
            best = max(scores, key=scores.get) if scores else min(values)
            saved = ops.save(ops.fit(kind, train_part, **{setting: best}), f"{fitted_in}/{_folder_name(i, dataset)}/{kind}")
            test = ops.accuracy(ops.predict(ops.load(kind, saved, spark), test_part)).first()
            won = (True, test["accuracy"] if test else None, saved)
            report += [(dataset, kind, value, scores.get(value), *(won if value == best else (False, None, None)))
                       for value in sorted(values)]
    publish_version(spark.createDataFrame(report, TUNING_SCHEMA).coalesce(1), root)
    return read_latest(spark, root).drop("folder")


def repeat_holdout(spark: SparkSession, data_dir: str, seeds: tuple[int, ...] = (10, 11, 12)) -> DataFrame:
    """Accuracy of four classifiers under several splits, with its mean and spread per dataset and
    model: a difference between two models that is smaller than their spreads may be chance."""
    runs = reduce(DataFrame.unionByName, [_holdout_report(spark, data_dir, s).withColumn("seed", F.lit(s)) for s in sorted(set(seeds))])
    of_model = Window.partitionBy("dataset", "model")
    return runs.select("dataset", "model", "seed", "train_rows", "test_rows", "accuracy",
                       F.avg("accuracy").over(of_model).alias("mean_accuracy"),
                       (F.max("accuracy").over(of_model) - F.min("accuracy").over(of_model)).alias("spread"))


# DuckDB checks for naive Bayes, from its closed form: prior ln((n_c + 1) / (N + C)),
# weight ln((s_cj + 1) / (sum_j s_cj + D)), prediction the best prior + weights . x.
_NB_PARAMS = """
tr AS (SELECT * FROM split WHERE NOT is_test),
n AS (SELECT dataset, count(*) AS big_n, count(DISTINCT label) AS c FROM tr GROUP BY dataset),
x AS (SELECT dataset, label, unnest(generate_series(1, len(features))) AS j, unnest(features) AS v FROM tr),
s AS (SELECT dataset, label, j, sum(v) AS s FROM x GROUP BY ALL),
tot AS (SELECT dataset, label, sum(s) AS st, count(*) AS d FROM s GROUP BY ALL),
nc AS (SELECT dataset, label, count(*) AS n_c FROM tr GROUP BY ALL),
params AS (SELECT s.dataset, s.label, ln((nc.n_c + 1) / (n.big_n + n.c)) AS prior,
                  list(ln((s.s + 1) / (tot.st + tot.d)) ORDER BY s.j) AS weights
           FROM s JOIN tot USING (dataset, label) JOIN nc USING (dataset, label) JOIN n USING (dataset)
           GROUP BY s.dataset, s.label, nc.n_c, n.big_n, n.c)
"""


def _nb_predictions(samples: str) -> str:
    return f"""
sc AS (SELECT q.sample_id, q.dataset, p.label,
              p.prior + list_sum(list_transform(generate_series(1, len(q.features)),
                                                lambda i: q.features[i] * p.weights[i])) AS score
       FROM {samples} q JOIN params p USING (dataset)),
pred AS (SELECT sample_id, dataset, arg_max(label, (score, -label)) AS prediction FROM sc GROUP BY ALL)
"""


def _nb_sql() -> tuple[str, str]:
    from sparkloom.plans.samples import CLEAN_LABELLED_CTE

    train_sql = f"""WITH {CLEAN_LABELLED_CTE}, {_NB_PARAMS},
te AS (SELECT * FROM split WHERE is_test), {_nb_predictions('te')},
acc AS (SELECT pred.dataset, avg((pred.prediction = te.label)::INT::DOUBLE) AS acc
        FROM pred JOIN te USING (sample_id) GROUP BY pred.dataset)
SELECT dataset, label, prior, weights, acc AS test_accuracy FROM params LEFT JOIN acc USING (dataset)
"""
    predict_sql = f"""WITH {CLEAN_LABELLED_CTE}, {_NB_PARAMS}, {_nb_predictions('good')}
SELECT sample_id, dataset, prediction FROM pred
"""
    return train_sql, predict_sql


TRAIN_NAIVE_BAYES_MODEL_SQL, PREDICT_NAIVE_BAYES_SQL = _nb_sql()
