"""Shapes in binary images: connected regions and skeletons.

Images come as text rows (``image_id, r, bits``, foreground ``'1'``) of any width and
height. They are cut into square tiles, so that a small image is one group and a huge one
spans many tasks. Work inside a tile is NumPy on a small grid; what crosses tile borders is
settled with Spark. Repeated rows change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.operators.components import component_labels
from sparkloom.operators.ordering import number_within
from sparkloom.session import checkpoint_dir, ship_package

TILE = 512
#: Cells around a tile that thinning sees; a round does a quarter as many passes.
MARGIN = 64

_STRIPS = "image_id bigint, r int, c0 int, bits string"
_REGIONS = ("image_id bigint, r int, c int, cells bigint, min_r int, max_r int, min_c int, max_c int, "
            "borders array<bigint>")


def _strips(rows: DataFrame) -> DataFrame:
    """Image rows as strips: ``image_id, r, c0, bits``, ``c0`` being the first cell's column."""
    return rows.select("image_id", "r", F.lit(0).alias("c0"), "bits")


def _tiles(strips: DataFrame, tile: int, margin: int) -> DataFrame:
    """The strips cut to tiles, each with the cells up to ``margin`` around it: adds ``tr, tc``."""
    def span(first: F.Column, last: F.Column) -> F.Column:
        return F.explode(F.sequence(F.floor((first - margin) / tile), F.floor((last + margin) / tile)))

    start = F.greatest(F.col("c0"), F.col("tc") * tile - margin)
    length = (F.col("tc") + 1) * tile + margin - start
    return (strips.where(F.col("bits").contains("1"))
            .withColumn("tr", span(F.col("r"), F.col("r")))
            .withColumn("tc", span(F.col("c0"), F.col("c0") + F.length("bits") - 1))
            .withColumn("start", start)
            .select("image_id", "tr", "tc", "r", F.col("start").cast("int").alias("c0"),
                    F.col("bits").substr(F.col("start").cast("int") - F.col("c0") + 1, length.cast("int")).alias("bits"))
            .where(F.col("bits").contains("1")))


def _grid(strips: pd.DataFrame) -> tuple[np.ndarray, int, int]:
    """The strips as a grid of truth values, and the row and column of its first cell."""
    top, left = int(strips["r"].min()), int(strips["c0"].min())
    lengths = strips["bits"].str.len()
    grid = np.zeros((int(strips["r"].max()) - top + 1, int((strips["c0"] + lengths).max()) - left), dtype=bool)
    for r, c, bits in zip(strips["r"] - top, strips["c0"] - left, strips["bits"]):
        grid[r, c:c + len(bits)] |= np.array([bits], dtype=f"U{len(bits)}").view("U1") == "1"
    return grid, top, left


def merged_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes with links ``a``-``b``, the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        if np.array_equal(la, lb):
            return label
        low = np.minimum(la, lb)
        np.minimum.at(label, la, low)
        np.minimum.at(label, lb, low)
        while not np.array_equal(label, label[label]):
            label = label[label]


def _tile_regions(key: tuple, strips: pd.DataFrame, tile: int) -> pd.DataFrame:
    """Regions inside one tile, each with the borders to other tiles that its cells touch."""
    grid, top, left = _grid(strips)
    r, c = np.nonzero(grid)
    number = np.full(grid.shape, -1)
    number[r, c] = np.arange(len(r))
    beside, below = grid[:, :-1] & grid[:, 1:], grid[:-1] & grid[1:]
    label = merged_labels(len(r), np.concatenate([number[:, :-1][beside], number[:-1][below]]),
                          np.concatenate([number[:, 1:][beside], number[1:][below]]))
    r, c = (r + top).astype(np.int64), (c + left).astype(np.int64)
    # A border is named by the cell to its right or below it, and its direction.
    across = [(c % tile == tile - 1, r, c + 1, 0), (c % tile == 0, r, c, 0),
              (r % tile == tile - 1, r + 1, c, 1), (r % tile == 0, r, c, 1)]
    borders = pd.concat([pd.DataFrame({"label": label[on], "border": (br[on] << 32) | (bc[on] << 1) | way})
                         for on, br, bc, way in across])
    cells = pd.DataFrame({"label": label, "r": r, "c": c}).groupby("label")
    found = cells.agg(cells=("r", "size"), min_r=("r", "min"), max_r=("r", "max"), min_c=("c", "min"), max_c=("c", "max"))
    touched = borders.groupby("label")["border"].agg(list)
    found["borders"] = [touched.get(i, []) for i in found.index]
    found.insert(0, "c", c[found.index])
    found.insert(0, "r", r[found.index])
    found.insert(0, "image_id", key[0])
    return found


def regions(rows: DataFrame, tile: int = TILE) -> DataFrame:
    """Connected regions of every image: ``image_id, region, cells, min_r, max_r, min_c, max_c``.

    Cells that share an edge are connected. Regions are numbered from 1 within the image, in
    the order of their first cells. A region is known by its first cell; parts in different
    tiles that touch the same border are joined as a graph of parts, not of cells.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    parts = (_tiles(_strips(rows), tile, 0).groupBy("image_id", "tr", "tc")
             .applyInPandas(lambda key, strips: _tile_regions(key, strips, tile), _REGIONS)
             .withColumn("part", F.struct("image_id", "r", "c")).checkpoint())
    links = (parts.select("part", F.explode("borders").alias("border")).groupBy("part.image_id", "border")
             .agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a != b"))
    whole = component_labels(links, "a", "b").withColumnRenamed("node", "part")
    joined = (parts.join(whole, "part", "left").withColumn("first", F.coalesce("label", "part"))
              .groupBy("first").agg(F.sum("cells").alias("cells"), F.min("min_r").alias("min_r"), F.max("max_r").alias("max_r"),
                                    F.min("min_c").alias("min_c"), F.max("max_c").alias("max_c"))
              .select("first.image_id", "first", "cells", "min_r", "max_r", "min_c", "max_c",
                      F.floor(F.col("first.r") / tile).alias("band")))
    return number_within(joined, "image_id", "band", ["first"], "region").select(
        "image_id", F.col("region").cast("bigint").alias("region"), "cells", "min_r", "max_r", "min_c", "max_c")


def _passes(grid: np.ndarray, times: int) -> Iterator[np.ndarray]:
    """The grid after each thinning pass, at most ``times``; what lies outside is background."""
    cells = np.pad(grid, 1)
    inner = (slice(1, -1), slice(1, -1))

    def at(dr: int, dc: int) -> np.ndarray:
        return cells[1 + dr:cells.shape[0] - 1 + dr, 1 + dc:cells.shape[1] - 1 + dc]

    for _ in range(times):
        for side in ((-1, 0), (1, 0), (0, -1), (0, 1)):
            n, s, w, e = at(-1, 0), at(1, 0), at(0, -1), at(0, 1)
            # The cell's Yokoi number: neighbours that it alone connects.
            number = sum((first & ~(corner & last)).astype(np.int8) for first, corner, last in
                         ((e, at(-1, 1), n), (n, at(-1, -1), w), (w, at(1, -1), s), (s, at(1, 1), e)))
            several = n.astype(np.int8) + s + w + e >= 2
            gone = cells[inner] & ~at(*side) & several & (number == 1)
            cells[inner] &= ~gone
        yield cells[inner].copy()


def _thin_tile(key: tuple, strips: pd.DataFrame, tile: int, margin: int) -> pd.DataFrame:
    """One tile's cells after a round of passes; ``busy`` if the last pass removed any."""
    image, tr, tc = key
    grid, top, left = _grid(strips)
    rows = slice(max(int(tr) * tile - top, 0), max((int(tr) + 1) * tile - top, 0))
    cols = slice(max(int(tc) * tile - left, 0), max((int(tc) + 1) * tile - left, 0))
    before, busy = grid, False
    for after in _passes(grid, margin // 4):
        busy = not np.array_equal(before[rows, cols], after[rows, cols])
        if np.array_equal(before, after):
            break
        before = after
    core = before[rows, cols]
    kept = np.flatnonzero(core.any(axis=1))
    lines = [(image, r + rows.start + top, cols.start + left, "".join(np.where(core[r], "1", "0")), busy) for r in kept]
    if busy and not lines:  # the tile is empty now, but its image must go on
        lines = [(image, top, left, "", busy)]
    return pd.DataFrame(lines, columns=["image_id", "r", "c0", "bits", "busy"])


def thin(rows: DataFrame, tile: int = TILE, margin: int = MARGIN) -> DataFrame:
    """The skeleton of every image: ``image_id, r, c`` of the cells that stay.

    A pass takes four steps, for the sides north, south, west and east. A step removes, all
    at once, each cell that has background on that side and at least two foreground
    neighbours across its edges, and whose removal neither parts nor joins anything. Passes
    repeat until one removes nothing.

    A step looks one cell far, so a tile that sees ``margin`` cells around it can do
    ``margin / 4`` passes by itself. Images that are not finished then go to another round.
    ``margin`` must be at least 4.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    todo, done = _strips(rows), None
    while True:
        thinned = (_tiles(todo, tile, margin).groupBy("image_id", "tr", "tc")
                   .applyInPandas(lambda key, strips: _thin_tile(key, strips, tile, margin), _STRIPS + ", busy boolean")
                   .checkpoint())
        busy = thinned.where("busy").select("image_id").distinct()
        finished = thinned.join(busy, "image_id", "left_anti").drop("busy")
        done = finished if done is None else done.unionByName(finished)
        if busy.isEmpty():
            break
        todo = thinned.join(busy, "image_id", "left_semi").drop("busy")
    cells = F.filter(F.sequence(F.lit(0), F.length("bits") - 1), lambda i: F.substring(F.col("bits"), i + 1, 1) == "1")
    return (done.where(F.length("bits") > 0).select("image_id", "r", "c0", F.explode(cells).alias("i"))
            .select("image_id", "r", (F.col("c0") + F.col("i")).cast("int").alias("c")))
