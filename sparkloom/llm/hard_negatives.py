"""Hard negatives for contrastive training, mined exactly with cover trees.

For an anchor and one of its positives, good negatives are rows of another label that are
nearly as similar to the anchor as the positive is: their scores lie in a window below the
positive's score. Scores are inner products of quantised vectors.

Each block of candidates gets a cover tree. A further component gives all candidates the
same norm, so that the distance between two of them bounds how much their inner products
with an anchor can differ. A node knows its centre and its covering radius, which shrinks
from level to level. From the two follow the least and the greatest score in the node. The
search goes down the most promising node first, skips nodes outside the window or below the
best rows found so far, and computes exact scores in the leaves.
"""

from __future__ import annotations

import heapq
import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkloom.llm.bitsliced_search import usable
from sparkloom.session import checkpoint_dir, ship_package

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: The window of a negative's score, in per cent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 1_024
#: Most children of a node.
FANOUT = 16
#: Greatest size of a quantised component, so that scores fit 64 bits.
MOST_VALUE = 1 << 26


@dataclass
class CoverTree:
    """Rows in tree order; node ``i`` holds ``first[i]:last[i]`` and has the nodes ``children[i]``."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    centres: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: list
    norm: float
    greatest: float

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> CoverTree:
        """A tree over at least one row.

        A node is split among rows that lie as far apart as possible, until the rest lies
        within half its radius or there are enough for the node's size; each row joins the nearest.
        """
        rows = rows.astype(float)
        square = np.einsum("ij,ij->i", rows, rows)
        norm = math.sqrt(square.max())
        level = np.hstack([rows, np.sqrt(np.maximum(square.max() - square, 0))[:, None]])
        distance = lambda part, c: np.sqrt(np.maximum(2 * norm ** 2 - 2 * (level[part] @ level[c]), 0))
        order = np.arange(len(rows))
        centre, radius, first, last, children = [0], [float(distance(order, 0).max())], [0], [len(rows)], [()]
        todo = [0]
        while todo:
            node = todo.pop()
            part = order[first[node]: last[node]]
            if len(part) <= LEAF_ROWS or radius[node] <= 1e-9 * norm:
                continue
            chosen, near = [centre[node]], distance(part, centre[node])
            owner, most = np.zeros(len(part), int), min(FANOUT, 1 + math.ceil(len(part) / LEAF_ROWS))
            while len(chosen) < most and near.max() > radius[node] / 2:
                chosen.append(int(part[near.argmax()]))
                far = distance(part, chosen[-1])
                owner[far < near] = len(chosen) - 1
                near = np.minimum(near, far)
            by_owner = np.argsort(owner, kind="stable")
            order[first[node]: last[node]] = part[by_owner]
            bounds = first[node] + np.searchsorted(owner[by_owner], np.arange(len(chosen) + 1))
            made = []
            for c, lo, hi in zip(chosen, bounds[:-1].tolist(), bounds[1:].tolist()):
                if lo < hi:
                    made.append(len(centre))
                    centre.append(c)
                    radius.append(float(distance(order[lo:hi], c).max()))
                    first.append(lo)
                    last.append(hi)
                    children.append(())
            if len(made) > 1:
                children[node] = tuple(made)
                todo += made
        return cls(ids[order], labels[order], rows[order], rows[centre], np.array(radius), np.array(first), np.array(last),
                   children, norm, float(np.abs(rows).max()))

    def scores(self, part: slice, q: np.ndarray) -> np.ndarray:
        """Exact inner products with rows of the tree, in doubles where these are exact."""
        if self.greatest * float(np.abs(q).max()) * len(q) < 2 ** 53:
            return (self.rows[part] @ q).astype(np.int64)
        return self.rows[part].astype(np.int64) @ q.astype(np.int64)

    def bounds(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product with ``q`` that each node can hold."""
        reach = math.sqrt(float(q @ q)) * self.norm
        if not reach:
            return np.zeros(len(self.radius)), np.zeros(len(self.radius))
        angle = np.arccos(np.clip(self.centres @ q / reach, -1, 1))
        spread = 2 * np.arcsin(np.clip(self.radius / (2 * self.norm), 0, 1))
        slack = 1 + 1e-6 * reach
        return (reach * np.cos(np.minimum(angle + spread, np.pi)) - slack,
                reach * np.cos(np.maximum(angle - spread, 0)) + slack)


class Search:
    """Searches of one tree for one anchor; scores of visited leaves are kept between them."""

    def __init__(self, tree: CoverTree, anchor: int, label: int, q: np.ndarray, same_label: bool):
        self.tree, self.q = tree, q.astype(float)
        self.low, self.high = tree.bounds(self.q)
        self.anchor, self.label, self.same = anchor, label, same_label
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _leaf(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        if node not in self.leaves:
            part = slice(self.tree.first[node], self.tree.last[node])
            ids = self.tree.ids[part]
            keep = ((self.tree.labels[part] == self.label) == self.same) & (ids != self.anchor)
            self.leaves[node] = ids[keep], self.tree.scores(part, self.q)[keep]
        return self.leaves[node]

    def best(self, k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``k`` rows with ``low <= score <= high``, best first."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        heap = [(-min(self.high[0], high), 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if len(scores) == k and -bound < scores[-1]:
                break
            if self.tree.children[node]:
                for child in self.tree.children[node]:
                    if self.high[child] >= low and self.low[child] <= high:
                        heapq.heappush(heap, (-min(self.high[child], high), child))
                continue
            new_ids, new = self._leaf(node)
            keep = (new >= (max(low, scores[-1]) if len(scores) == k else low)) & (new <= high)
            if keep.any():
                ids, scores = np.concatenate([ids, new_ids[keep]]), np.concatenate([scores, new[keep]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
        return ids, scores


def _plant(table: pa.Table) -> pa.Table:
    tree = CoverTree.build(table["id"].to_numpy(), table["label"].to_numpy(), np.stack(table["v"].to_numpy()))
    return pa.table({"block": table["block"][:1], "tree": [pickle.dumps(tree)]})


def _searcher(k: int, same_label: bool):
    def run(trees: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        for planted in trees["tree"].to_pylist():
            tree = pickle.loads(planted)
            for r in queries.to_pylist():
                search = Search(tree, r["id"], r["label"], np.array(r["v"]), same_label)
                for w in r["windows"]:
                    ids, scores = search.best(k, w["low"], w["high"])
                    found.append((np.full(len(ids), r["id"]), np.full(len(ids), w["positive"]), np.full(len(ids), w["score"]), ids, scores))
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor", "positive", "positive_score", "id", "score"), columns)))
    return run


def quantised_rows(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, label, v`` of the rows that take part."""
    small = ~F.exists(vector_col, lambda x: F.abs(x.cast("double")) > MOST_VALUE / scale)
    value: Column = F.transform(vector_col, lambda x: F.floor(x.cast("double") * float(scale)).cast("long"))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col)))
            .where(small).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), value.alias("v")))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` rows of its label with the greatest scores.
    For each, the ``negatives`` best rows of other labels are returned whose score is
    between ``least_percent`` and ``most_percent`` of the positive's; a positive whose score
    isn't above 0 has an empty or single-valued window. Equal scores go to the smaller id.

    Labels are whole numbers. Rows with a null id or label take no part, nor do vectors that
    are null, empty, hold null or non-finite components or quantised ones beyond
    ``MOST_VALUE``. Vectors of different lengths never meet. Rows that repeat an id are
    candidates of their own; as an anchor such an id is asked once, with its smallest label
    and vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    rows = quantised_rows(vectors, id_col, label_col, vector_col, scale)
    asked = (quantised_rows(anchors, id_col, label_col, vector_col, scale).groupBy("id")
             .agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.*").checkpoint())
    parts = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(asked.count() / QUERY_ROWS))
    start = F.size("v").cast("long") * parts
    trees = (rows.withColumn("block", start + F.pmod(F.xxhash64("id"), F.lit(parts))).groupBy("block")
             .applyInArrow(_plant, "block long, tree binary").checkpoint()
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))

    def search(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        dealt = (queries.withColumn("group", F.pmod(F.hash("id"), F.lit(groups)))
                 .withColumn("block", F.explode(F.sequence(start, start + parts - 1))))
        found = trees.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInArrow(
            _searcher(k, same_label), "anchor long, positive long, positive_score long, id long, score long")
        place = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    window = lambda positive, score, low, high: F.struct(positive.cast("long").alias("positive"), score.cast("long").alias("score"),
                                                         low.cast("long").alias("low"), high.cast("long").alias("high"))
    edge = F.lit((1 << 63) - 1)
    near = search(asked.withColumn("windows", F.array(window(F.lit(0), F.lit(0), -edge, edge))), positives, True)
    hundredth = lambda percent, up: F.expr(f"(score * {percent} - pmod(score * {percent}, 100)) div 100"
                                           + (f" + if(pmod(score * {percent}, 100) > 0, 1, 0)" if up else ""))
    windows = near.groupBy("anchor").agg(F.collect_list(
        window(F.col("id"), F.col("score"), hundredth(least_percent, True), hundredth(most_percent, False))).alias("windows"))
    return search(asked.join(windows, asked["id"] == windows["anchor"]).drop("anchor"), negatives, False).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
