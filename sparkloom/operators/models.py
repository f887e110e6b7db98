"""Classifiers from ``pyspark.ml``: fit per dataset, save, load, predict, describe.

Labels are mapped to class indices 0..C-1 in ascending label order (the order
``pyspark.ml`` expects) and predictions are mapped back, so models learn and report
the original labels whatever their values. The label list of a model is saved beside
it. Features reach the models as ``Vector`` columns only at this boundary.

A fitted model is stored as ``<folder>/model`` (the classifier's own format) and
``<folder>/labels`` (its sorted labels, one row each), and ``<folder>/features`` where
samples mix numbers and text categories. Categories have no order: they reach the trees as
nominal attributes, so that a split may send any set of them to either side.

Naive Bayes has a closed form and is fitted for all datasets at once, in one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkloom.operators.facts import with_facts

SEED = 10


def _logistic(iterations: int = 10):
    return LogisticRegression(maxIter=iterations, regParam=0.0, elasticNetParam=0.0, fitIntercept=False,
                              family="multinomial")


def _tree(depth: int = 5):
    return DecisionTreeClassifier(impurity="gini", maxDepth=depth, maxBins=32, seed=SEED)


def _forest(trees: int = 5, depth: int = 4, seed: int = SEED):
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=32, impurity="gini",
                                  featureSubsetStrategy="sqrt", seed=seed)


ESTIMATORS = {"logistic": _logistic, "tree": _tree, "forest": _forest}
MODEL_CLASSES = {"logistic": LogisticRegressionModel, "tree": DecisionTreeClassificationModel,
                 "forest": RandomForestClassificationModel}


@dataclass
class Fitted:
    kind: str
    model: object
    labels: list
    features: PipelineModel | None = None


def with_index(samples: DataFrame, labels: list) -> DataFrame:
    """Adds ``index``: the label's position in the sorted ``labels`` (NULL if unseen)."""
    arr = F.array(*[F.lit(v) for v in labels])
    return samples.withColumn("index", (F.array_position(arr, F.col("label")) - 1).cast("double"))


def _as_category(name: str):
    """A category as text that is never null and keeps null apart from every value."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))


def fit_features(train: DataFrame, numbers: list[str], categories: list[str]) -> PipelineModel:
    """How to make vectors of number and text columns. Null is a category, and so are all values not seen here."""
    indexers = [StringIndexer(inputCol=f"_text_{c}", outputCol=f"_index_{c}", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in categories]
    together = VectorAssembler(inputCols=[*numbers, *[f"_index_{c}" for c in categories]], outputCol="vec")
    return Pipeline(stages=[*indexers, together]).fit(train.select("*", *[_as_category(c).alias(f"_text_{c}") for c in categories]))


def vectors(samples: DataFrame, features: PipelineModel | None = None) -> DataFrame:
    """Adds ``vec``, from the array ``features`` or from the columns that ``features`` was fitted on."""
    if features is None:
        return samples.withColumn("vec", array_to_vector("features"))
    names = [s.getInputCol() for s in features.stages if isinstance(s, StringIndexerModel)]
    texts = samples.select("*", *[_as_category(n.removeprefix("_text_")).alias(n) for n in names])
    return features.transform(texts).select(*samples.columns, "vec")


def fit(kind: str, train: DataFrame, numbers: list[str] | None = None, categories: list[str] | None = None, **settings) -> Fitted:
    """Fit classifier ``kind`` on ``train``, with settings such as ``iterations`` (logistic),
    ``depth`` (tree, forest), ``trees`` and ``seed`` (forest).

    ``train`` has ``label`` and either the array ``features`` or the columns named by
    ``numbers`` (not null) and ``categories`` (text).
    """
    labels = sorted(r["label"] for r in train.select("label").distinct().collect())
    features = fit_features(train, numbers or [], categories) if categories else None
    est = ESTIMATORS[kind](**settings).setFeaturesCol("vec").setLabelCol("index")
    if features:
        widest = max(len(s.labels) + 1 for s in features.stages if isinstance(s, StringIndexerModel))
        est = est.setMaxBins(max(est.getMaxBins(), widest))
    return Fitted(kind, est.fit(vectors(with_index(train, labels), features)), labels, features)


def _transform(model, samples: DataFrame, name: str) -> DataFrame:
    """Adds the model's class index as column ``name``, without its other outputs."""
    model = model.copy()
    model.setFeaturesCol("vec").setPredictionCol(name)
    for col in ("setRawPredictionCol", "setProbabilityCol"):
        if hasattr(model, col):
            getattr(model, col)("")
    return model.transform(samples)


def predict(fitted: Fitted, samples: DataFrame) -> DataFrame:
    """Adds ``prediction`` (an original label) to ``samples``.

    A forest predicts the class with the most tree votes, the smallest one at a tie.
    (The forest model itself would sum the trees' class probabilities instead.)
    """
    arr = F.array(*[F.lit(v) for v in fitted.labels])
    out = vectors(samples, fitted.features)
    if fitted.kind == "forest":
        names = [f"_tree_{i}" for i in range(len(fitted.model.trees))]
        for name, tree in zip(names, fitted.model.trees):
            out = _transform(tree, out, name)
        votes = F.array(*names)
        tally = F.transform(F.array_distinct(votes), lambda c: F.struct(
            F.size(F.filter(votes, lambda v: v == c)).alias("n"), (-c).alias("c")))
        out = out.withColumn("_pred", -F.array_max(tally)["c"]).drop(*names)
    else:
        out = _transform(fitted.model, out, "_pred")
    return (out.withColumn("prediction", F.element_at(arr, F.col("_pred").cast("int") + 1))
            .drop("_pred", "vec"))


def save(fitted: Fitted, folder: str) -> str:
    spark = SparkSession.getActiveSession()
    fitted.model.write().save(f"{folder}/model")
    spark.createDataFrame([(v,) for v in fitted.labels], "label int").coalesce(1).write.parquet(f"{folder}/labels")
    if fitted.features:
        fitted.features.write().save(f"{folder}/features")
    return folder


def load(kind: str, folder: str, spark: SparkSession, mixed: bool = False) -> Fitted:
    """The model saved in ``folder``; ``mixed`` says that it was fitted on text categories too."""
    model = MODEL_CLASSES[kind].load(f"{folder}/model")
    labels = sorted(r["label"] for r in spark.read.parquet(f"{folder}/labels").collect())
    return Fitted(kind, model, labels, PipelineModel.load(f"{folder}/features") if mixed else None)


def accuracy(predicted: DataFrame) -> DataFrame:
    """Share of rows whose ``prediction`` equals ``label`` (NULL with no rows)."""
    return predicted.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def fit_naive_bayes(train: DataFrame, key: str = "dataset") -> DataFrame:
    """``key, label, prior, weights``: multinomial naive Bayes with add-one smoothing for every ``key``.

    With n rows of a label and s_j the sum of their feature j (not negative): prior is
    ln((n + 1) / (rows + labels)), weight j is ln((s_j + 1) / (sum of all s + features)).
    """
    summed = train.groupBy(key, "label").agg(F.count("*").alias("n"), vector_to_array(Summarizer.sum(array_to_vector("features"))).alias("s"))
    within = Window.partitionBy(key)
    total = F.aggregate("s", F.lit(0.0), lambda a, x: a + x) + F.size("s")
    return (summed.withColumn("prior", F.log((F.col("n") + 1) / (F.sum("n").over(within) + F.count("*").over(within))))
            .withColumn("total", total)
            .select(key, "label", "prior", F.transform("s", lambda x: F.log((x + 1) / F.col("total"))).alias("weights")))


def predict_naive_bayes(parameters: DataFrame, samples: DataFrame, key: str = "dataset") -> DataFrame:
    """Adds ``prediction``: the label of greatest prior plus weighted features, the smallest at a tie.

    It is null where no model was fitted for the sample's ``key``.
    """
    models = parameters.groupBy(key).agg(F.collect_list(F.struct("label", "prior", "weights")).alias("_classes"))
    score = lambda c: F.aggregate(F.zip_with(c["weights"], "features", lambda w, x: w * x), c["prior"], lambda a, x: a + x)
    best = F.array_max(F.transform("_classes", lambda c: F.struct(score(c).alias("score"), (-c["label"]).alias("label"))))
    return with_facts(samples, models, key).withColumn("prediction", -best["label"]).drop("_classes")


def tree_nodes(spark: SparkSession, kind: str, folder: str, mixed: bool = False) -> DataFrame:
    """Nodes of a saved tree or forest: ``tree_id, node_id, is_leaf, feature, threshold, left_categories,
    left_child, right_child, gain, impurity, instances, prediction`` (an original label).

    A split on a number has a ``threshold``; one on a category has ``left_categories``, the
    values that go left, where null stands for null and ``(other)`` for values not seen in training.
    """
    data = spark.read.parquet(f"{folder}/model/data")
    labels = sorted(r["label"] for r in spark.read.parquet(f"{folder}/labels").collect())
    arr = F.array(*[F.lit(v) for v in labels])
    # A single tree stores one row per node; a forest nests each node under its tree id.
    if "nodeData" in data.columns:
        nodes = data.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    else:
        nodes = data.select(F.lit(0).alias("tree_id"), "*")
    names = F.lit(None).cast("array<string>")
    if mixed:
        *indexers, together = PipelineModel.load(f"{folder}/features").stages
        first = len(together.getInputCols()) - len(indexers)
        for i, indexer in enumerate(indexers):
            values = F.array(*[F.lit(v[1:] if v else None).cast("string") for v in indexer.labels], F.lit("(other)"))
            names = F.when(F.col("split.featureIndex") == first + i, values).otherwise(names)
    leaf, by_category = F.col("leftChild") < 0, F.col("split.numCategories") > 0
    values = F.col("split.leftCategoriesOrThreshold")
    return nodes.withColumn("_names", names).select(
        F.col("tree_id").cast("int").alias("tree_id"), F.col("id").cast("int").alias("node_id"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~leaf & ~by_category, F.get(values, F.lit(0))).alias("threshold"),
        F.when(~leaf & by_category, F.transform(values, lambda v: F.get("_names", v.cast("int")))).alias("left_categories"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_child"),
        F.when(~leaf, F.col("gain")).alias("gain"), F.col("impurity"),
        F.col("rawCount").alias("instances"),
        F.element_at(arr, F.col("prediction").cast("int") + 1).alias("prediction"))
