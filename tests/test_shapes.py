"""Regions and skeletons of images, against plain Python versions and with small tiles."""

from __future__ import annotations

import random

import pytest

from sparkloom.operators import raster, shapes
from sparkloom.sources.tables import SCHEMAS, read_table


def _images(spark, images):
    rows = [(i, r, bits) for i, image in images.items() for r, bits in enumerate(image)]
    return spark.createDataFrame(rows, SCHEMAS["raster_rows"])


def _cells(image):
    return {(r, c) for r, bits in enumerate(image) for c, bit in enumerate(bits or "") if bit == "1"}


def _plain_regions(cells):
    """``(cells, bounding box)`` of each region, in the order of first cells."""
    left, found = set(cells), []
    for first in sorted(cells):
        if first not in left:
            continue
        left.discard(first)
        region, todo = {first}, [first]
        while todo:
            r, c = todo.pop()
            for near in ((r - 1, c), (r + 1, c), (r, c - 1), (r, c + 1)):
                if near in left:
                    left.discard(near)
                    region.add(near)
                    todo.append(near)
        rs, cs = [r for r, _ in region], [c for _, c in region]
        found.append((len(region), min(rs), max(rs), min(cs), max(cs)))
    return found


def _plain_skeleton(cells):
    cells = set(cells)
    triples = (((0, 1), (-1, 1), (-1, 0)), ((-1, 0), (-1, -1), (0, -1)), ((0, -1), (1, -1), (1, 0)), ((1, 0), (1, 1), (0, 1)))
    while True:
        before = len(cells)
        for side in ((-1, 0), (1, 0), (0, -1), (0, 1)):
            gone = set()
            for r, c in cells:
                def has(d):
                    return (r + d[0], c + d[1]) in cells
                number = sum(has(a) and not (has(b) and has(d)) for a, b, d in triples)
                if not has(side) and sum(map(has, ((-1, 0), (1, 0), (0, -1), (0, 1)))) >= 2 and number == 1:
                    gone.add((r, c))
            cells -= gone
        if len(cells) == before:
            return cells


def _random_images():
    """Made-up images for the test: noise, a thick blob, a spiral, and empty or ragged rows."""
    rng = random.Random(5)
    noise = {i: ["".join(rng.choices("01", (1, 2), k=23)) for _ in range(19)] for i in range(4)}
    spiral = ["1111111111", "0000000001", "1111111101", "1000000101", "1011110101", "1010010101", "1010000101",
              "1011111101", "1000000001", "1111111111"]
    return noise | {10: ["1" * 40] * 33, 11: spiral, 12: ["", None, "000"], 13: ["1", "0101", "", "1111"], 14: ["11", "11"]}


@pytest.mark.parametrize("tile", [4, 7, shapes.TILE])
def test_regions_equal_a_flood_fill(spark, tile):
    images = _random_images()
    rows = _images(spark, images)
    got = {}
    for row in sorted(shapes.regions(rows.union(rows), tile).collect()):
        assert row["region"] == len(got.setdefault(row["image_id"], [])) + 1
        got[row["image_id"]].append(tuple(row)[2:])
    assert got == {i: _plain_regions(_cells(image)) for i, image in images.items() if _cells(image)}


@pytest.mark.parametrize("tile,margin", [(5, 4), (8, 12), (shapes.TILE, shapes.MARGIN)])
def test_skeletons_equal_a_cell_by_cell_version(spark, tile, margin):
    images = _random_images()
    rows = _images(spark, images)
    got = sorted(tuple(r) for r in shapes.thin(rows.union(rows), tile, margin).collect())
    assert got == sorted((i, r, c) for i, image in images.items() for r, c in _plain_skeleton(_cells(image)))


def test_blocks_leave_a_line(spark):
    rows = _images(spark, {1: ["111"] * 3, 2: ["11", "11"], 3: ["11111"]})
    got = sorted(tuple(r) for r in shapes.thin(rows).collect())
    assert got == [(1, 1, 0), (1, 1, 1), (1, 1, 2), (2, 1, 0), (2, 1, 1), *[(3, 0, c) for c in range(5)]]


def test_no_images(spark):
    none = spark.createDataFrame([], SCHEMAS["raster_rows"])
    assert shapes.regions(none).count() == 0
    assert shapes.thin(none).count() == 0


def test_regions_fit_the_connectivity_labels(spark, small_dir):
    rows = read_table(spark, small_dir, "raster_rows")
    found = shapes.regions(rows)
    assert found.groupBy().sum("cells").first()[0] == raster.distinct_pixels(rows).count()
    assert found.where("cells = 1").count() == raster.yokoi(raster.pixels(rows)).where("label = 0").count()
