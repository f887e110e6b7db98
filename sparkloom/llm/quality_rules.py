"""Text quality scores from a sparse ensemble of rules over text statistics.

Trees fitted on labelled texts propose conjunctive rules (the paths from their roots), a
lasso logistic regression keeps the few rules that help, and the kept rules are compiled
into one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.llm import wordblocks as wb
from sparkloom.session import checkpoint_dir, ship_package

#: Most labelled rows that a fit should read.
TRAINING_ROWS = 20_000
TREES, DEPTH = 20, 3
LASSO = 0.002

#: Statistics of a text. Shares are of its bytes, words or lines.
STATISTICS = ("words", "word_bytes", "longest_word", "upper", "digits", "symbols", "beyond_ascii", "distinct_words",
              "commonest_word", "distinct_pairs", "symbol_words", "distinct_lines", "line_words")

_CLASS = np.zeros(256, np.uint8)
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-!?()"]] = 1
_CLASS[48:58] = 2
_CLASS[65:91] = 3
_CLASS[128:] = 4


@dataclass(frozen=True)
class Rule:
    """Holds where each statistic lies above (True) or not above (False) its limit."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, [F.col(s) > x if above else F.col(s) <= x for s, above, x in self.terms])


@dataclass(frozen=True)
class QualityModel:
    rules: tuple[Rule, ...]
    intercept: float

    def column(self) -> Column:
        """The score as an expression over the columns of :func:`statistics`."""
        total = reduce(lambda a, b: a + b, [F.when(r.column(), r.weight).otherwise(0.0) for r in self.rules],
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _longest_run(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values per document and how often its commonest value occurs."""
    values = values.copy()
    at = bounds.tolist()
    for lo, hi in zip(at[:-1], at[1:]):
        values[lo:hi].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    full = np.diff(bounds) > 0
    fresh[bounds[:-1][full]] = True
    starts = np.flatnonzero(fresh)
    runs = np.diff(np.append(starts, len(values)))
    first = np.searchsorted(starts, bounds)
    most = np.zeros(len(full), np.int64)
    if full.any():
        most[full] = np.maximum.reduceat(runs, first[:-1][full])
    return np.diff(first), most


def _block_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    found = wb.words(data, offsets)
    size, words = np.maximum(np.diff(offsets), 1), found.per_doc()
    some = np.maximum(words, 1)
    kinds = _CLASS[data]
    full = np.diff(offsets) > 0
    share = {}
    for kind, name in ((1, "symbols"), (2, "digits"), (3, "upper"), (4, "beyond_ascii")):
        share[name] = np.zeros(len(size))
        if full.any():
            share[name][full] = np.add.reduceat(kinds == kind, offsets[:-1][full], dtype=np.int64) / size[full]
    lengths = found.ends - found.starts
    longest, has = np.zeros(len(words)), words > 0
    if has.any():
        longest[has] = np.maximum.reduceat(lengths, found.first[:-1][has])
    distinct, most = _longest_run(found.hashes, found.first)
    pairs, pair_bounds = wb.shingles(found, 2)
    distinct_pairs, _ = _longest_run(pairs, pair_bounds)
    marked = kinds[np.minimum(found.ends - 1, max(len(data) - 1, 0))] == 1 if len(lengths) else np.zeros(0, bool)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][full], breaks + 1) if full.any() else np.zeros(0, np.int64)
    first_words = np.searchsorted(found.starts, line_starts)
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * np.uint64(3) + np.uint64(1), dtype=np.uint64)])
    lines = totals[np.append(first_words[1:], len(found.hashes))] - totals[first_words]
    line_starts, lines = line_starts[lines != 0], lines[lines != 0]
    line_bounds = np.searchsorted(line_starts, offsets)
    distinct_lines, _ = _longest_run(lines, line_bounds)
    n_lines = np.maximum(np.diff(line_bounds), 1)
    return share | {
        "words": words, "word_bytes": wb.sums(lengths, found.first) / some, "longest_word": longest,
        "distinct_words": distinct / some, "commonest_word": most / some,
        "distinct_pairs": distinct_pairs / np.maximum(np.diff(pair_bounds), 1),
        "symbol_words": wb.sums(marked.astype(np.int64), found.first) / some,
        "distinct_lines": distinct_lines / n_lines, "line_words": words / n_lines}


def _measure(kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in wb.blocks(batch["text"]):
                found = _block_statistics(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch[c].slice(lo, hi - lo) for c in kept] + [pa.array(found[s].astype(float)) for s in STATISTICS],
                    [*kept, *STATISTICS])
    return run


def statistics(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the statistics of each whole text; all are 0 for a text without words."""
    ship_package(docs.sparkSession)
    names = [f"kept_{i}" for i in range(len(keep))]
    kinds = [f"{n} {docs.schema[c].dataType.simpleString()}" for n, c in zip(names, keep)]
    measured = docs.select(*[F.col(c).alias(n) for n, c in zip(names, keep)], F.col(text_col).alias("text")).mapInArrow(
        _measure(names), ", ".join(kinds + [f"{s} double" for s in STATISTICS]))
    return measured.withColumnsRenamed(dict(zip(names, keep)))


def _paths(node, terms: tuple = ()) -> Iterator[tuple]:
    """All paths from a tree's root to its nodes, as rule terms; a repeated limit is tightened."""
    if terms:
        yield tuple(sorted(terms))
    if node.subtreeDepth() == 0:
        return
    name, limit = STATISTICS[node.split().featureIndex()], node.split().threshold()
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        yield from _paths(child, tuple(t for t in terms if t[:2] != (name, above)) + ((name, above, limit),))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on rows with label 0 or 1; rows with any other label are left out.

    With one class only, or without rows, the model gives every text that class's smoothed share.
    """
    checkpoint_dir(labelled.sparkSession)
    rows = statistics(labelled.where(F.col(label_col).isin(0, 1)), text_col, (label_col,)).withColumnRenamed(
        label_col, "label").withColumn("label", F.col("label").cast("double")).checkpoint()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = (sizes.get(1.0, 0) + 1) / (sum(sizes.values()) + 2)
    flat = QualityModel((), math.log(share / (1 - share)))
    if len(sizes) < 2:
        return flat
    balance = F.when(F.col("label") == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=17, weightCol="balance", minInstancesPerNode=3,
                                    featureSubsetStrategy="0.5").fit(
        VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows.withColumn("balance", balance)))
    rules = [Rule(t) for t in sorted({p for tree in forest.trees for p in _paths(tree._java_obj.rootNode())})]
    if not rules:
        return flat
    names = [f"rule_{i}" for i in range(len(rules))]
    held = VectorAssembler(inputCols=names, outputCol="features").transform(
        rows.select("label", *[r.column().cast("double").alias(n) for r, n in zip(rules, names)])).select(
        "label", "features").checkpoint()
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held)
    kept = tuple(Rule(r.terms, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w)
    return QualityModel(kept, float(lasso.intercept))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: how likely the text is of good quality, from 0 to 1.

    Null, empty and blank texts are scored as texts whose statistics are all 0.
    """
    return statistics(docs, text_col, (id_col,)).select(id_col, model.column().alias("score"))
