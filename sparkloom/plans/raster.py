"""Raster jobs over ``raster_rows``: pixels, Yokoi labels, histograms, drawings, regions, skeletons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.operators import raster as ops
from sparkloom.operators import shapes
from sparkloom.session import run_dir
from sparkloom.sources.tables import read_table


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.yokoi(ops.pixels(read_table(spark, data_dir, "raster_rows")))


def raster_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct foreground cell."""
    return ops.distinct_pixels(read_table(spark, data_dir, "raster_rows"))


def yokoi_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yokoi 4-connectivity label of every foreground cell."""
    return _labels(spark, data_dir)


def connectivity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreground cells per image and label 0 to 5."""
    return ops.histogram(_labels(spark, data_dir))


def yokoi_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image drawn as text rows of label digits; one text file per image is
    written, and the rows are returned."""
    rows = ops.label_rows(_labels(spark, data_dir))
    ops.write_label_files(rows, f"{run_dir(spark, 'yokoi_label_rows')}/images")
    return rows


def image_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate connected shapes of every image, with size and bounding box."""
    return shapes.regions(read_table(spark, data_dir, "raster_rows"))


def thin_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of every image's skeleton: thin lines that keep each shape and hole."""
    return shapes.thin(read_table(spark, data_dir, "raster_rows"))


# DuckDB checks.
RASTER_PIXELS_SQL = """
SELECT DISTINCT image_id, r, (c - 1)::INT AS c
FROM (SELECT image_id, r, bits, unnest(generate_series(1, length(bits))) AS c FROM raster_rows)
WHERE substr(bits, c, 1) = '1'
"""
YOKOI_CONNECTIVITY_SQL = f"""
WITH p AS ({RASTER_PIXELS_SQL}),
n AS (SELECT p.image_id, p.r, p.c,
        EXISTS (SELECT 1 FROM p q WHERE q.image_id = p.image_id AND q.r = p.r AND q.c = p.c + 1) AS e,
        EXISTS (SELECT 1 FROM p q WHERE q.image_id = p.image_id AND q.r = p.r - 1 AND q.c = p.c + 1) AS ne,
        EXISTS (SELECT 1 FROM p q WHERE q.image_id = p.image_id AND q.r = p.r - 1 AND q.c = p.c) AS n,
        EXISTS (SELECT 1 FROM p q WHERE q.image_id = p.image_id AND q.r = p.r - 1 AND q.c = p.c - 1) AS nw,
        EXISTS (SELECT 1 FROM p q WHERE q.image_id = p.image_id AND q.r = p.r AND q.c = p.c - 1) AS w,
        EXISTS (SELECT 1 FROM p q WHERE q.image_id = p.image_id AND q.r = p.r + 1 AND q.c = p.c - 1) AS sw,
        EXISTS (SELECT 1 FROM p q WHERE q.image_id = p.image_id AND q.r = p.r + 1 AND q.c = p.c) AS s,
        EXISTS (SELECT 1 FROM p q WHERE q.image_id = p.image_id AND q.r = p.r + 1 AND q.c = p.c + 1) AS se
      FROM p)
SELECT image_id, r, c,
  (CASE WHEN e AND ne AND n AND nw AND w AND sw AND s AND se THEN 5 ELSE
     (e AND NOT (ne AND n))::INT + (n AND NOT (nw AND w))::INT
   + (w AND NOT (sw AND s))::INT + (s AND NOT (se AND e))::INT END)::INT AS label
FROM n
"""
CONNECTIVITY_HISTOGRAM_SQL = f"""
WITH l AS ({YOKOI_CONNECTIVITY_SQL}),
i AS (SELECT DISTINCT image_id FROM l),
g AS (SELECT image_id, unnest([0, 1, 2, 3, 4, 5]) AS label FROM i)
SELECT g.image_id, g.label, count(l.label)::BIGINT AS pixels
FROM g LEFT JOIN l USING (image_id, label) GROUP BY g.image_id, g.label
"""
YOKOI_LABEL_ROWS_SQL = f"""
WITH l AS ({YOKOI_CONNECTIVITY_SQL}),
d AS (SELECT image_id, max(c) + 1 AS w, max(r) + 1 AS h FROM l GROUP BY image_id),
rr AS (SELECT image_id, w, unnest(generate_series(0, h - 1)) AS r FROM d)
SELECT rr.image_id, rr.r::INT AS r,
       string_agg(coalesce(l.label::VARCHAR, ' '), '' ORDER BY cc.c) AS text
FROM rr, LATERAL (SELECT unnest(generate_series(0, rr.w - 1)) AS c) cc
LEFT JOIN l ON l.image_id = rr.image_id AND l.r = rr.r AND l.c = cc.c
GROUP BY rr.image_id, rr.r
"""
