"""Binary images as sparse pixel tables, and Yokoi 4-connectivity labels.

An image is stored as text rows (``image_id, r, bits``) and handled as the set of its
foreground cells ``image_id, r, c``. The 3 x 3 neighbourhood of every cell is found
without any self-join: each foreground cell sends one bit to itself and to each of
its eight neighbour positions, and a ``bit_or`` per position collects a 9-bit mask.
Positions whose own bit is set are the foreground cells, and the label is a
function of the mask. Repeated input rows only repeat bits, which ``bit_or`` absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Neighbour offsets (row, column) and their mask bits. N is the row above, E the
# column to the right.
OFFSETS = {
    "C": (0, 0), "E": (0, 1), "NE": (-1, 1), "N": (-1, 0), "NW": (-1, -1),
    "W": (0, -1), "SW": (1, -1), "S": (1, 0), "SE": (1, 1),
}
BITS = {name: 1 << i for i, name in enumerate(OFFSETS)}
# Yokoi's four neighbour triples for 4-connectivity: (first cell, the other two).
TRIPLES = (("E", "NE", "N"), ("N", "NW", "W"), ("W", "SW", "S"), ("S", "SE", "E"))


def pixels(rows: DataFrame) -> DataFrame:
    """One row per foreground cell (``'1'``): ``image_id, r, c`` (not de-duplicated)."""
    cols = F.sequence(F.lit(0), F.length("bits") - 1)
    ones = F.filter(cols, lambda i: F.substring(F.col("bits"), i + 1, 1) == "1")
    return (rows.where(F.length("bits") > 0)
            .select("image_id", "r", F.explode(ones).alias("c"))
            .withColumn("c", F.col("c").cast("int")))


def distinct_pixels(rows: DataFrame) -> DataFrame:
    return pixels(rows).distinct()


def _has(mask: str, name: str) -> str:
    return f"(({mask} & {BITS[name]}) <> 0)"


def label_sql(mask: str = "mask") -> str:
    """Yokoi label (0 to 5) of the cell whose 9-bit neighbourhood mask is ``mask``."""
    all_eight = sum(BITS[n] for n in OFFSETS if n != "C")
    terms = [f"CASE WHEN {_has(mask, b)} AND NOT ({_has(mask, c)} AND {_has(mask, d)}) THEN 1 ELSE 0 END"
             for b, c, d in TRIPLES]
    return f"CASE WHEN ({mask} & {all_eight}) = {all_eight} THEN 5 ELSE {' + '.join(terms)} END"


def yokoi(pixel_rows: DataFrame) -> DataFrame:
    """``image_id, r, c, label`` for every distinct foreground cell."""
    sends = F.explode(F.array(*[
        F.struct((F.col("r") - dr).alias("tr"), (F.col("c") - dc).alias("tc"), F.lit(BITS[name]).alias("bit"))
        for name, (dr, dc) in OFFSETS.items()])).alias("s")
    masks = (pixel_rows.select("image_id", sends)
             .groupBy("image_id", F.col("s.tr").alias("r"), F.col("s.tc").alias("c"))
             .agg(F.bit_or("s.bit").alias("mask")))
    return (masks.where(F.col("mask").bitwiseAND(BITS["C"]) != 0)
            .select("image_id", F.col("r").cast("int").alias("r"), F.col("c").cast("int").alias("c"),
                    F.expr(label_sql()).cast("int").alias("label")))


def histogram(labels: DataFrame) -> DataFrame:
    """``image_id, label, pixels`` for labels 0 to 5 of every image with foreground."""
    counts = labels.groupBy("image_id").agg(
        *[F.count(F.when(F.col("label") == k, 1)).alias(f"l{k}") for k in range(6)])
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("label"), F.col(f"l{k}").alias("pixels"))
                                  for k in range(6)])).alias("h")
    return counts.select("image_id", stacked).select("image_id", "h.label", "h.pixels")


def label_rows(labels: DataFrame) -> DataFrame:
    """``image_id, r, text``: each image drawn as rows of label digits and spaces.

    Width and height come from the largest foreground column and row. Rows are
    generated per image (bounded by its height), and each row's cells (bounded by its
    width) are gathered and placed with one array transform.
    """
    dims = labels.groupBy("image_id").agg((F.max("c") + 1).alias("w"), (F.max("r") + 1).alias("h"))
    all_rows = dims.select("image_id", "w", F.explode(F.sequence(F.lit(0), F.col("h") - 1)).alias("r"))
    cells = labels.groupBy("image_id", "r").agg(
        F.map_from_entries(F.collect_list(F.struct("c", F.col("label").cast("string")))).alias("m"))
    line = F.array_join(F.transform(F.sequence(F.lit(0), F.col("w") - 1),
                                    lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(" "))), "")
    # Both sides grow with the images, so neither may be gathered and sent to every task.
    return (all_rows.join(cells.hint("merge"), ["image_id", "r"], "left")
            .select("image_id", F.col("r").cast("int").alias("r"), line.alias("text")))


def write_label_files(rows: DataFrame, path: str) -> str:
    """Write one text file per image (folder ``image_id=<id>``), rows in order."""
    (rows.repartition("image_id").sortWithinPartitions("image_id", "r")
     .select("image_id", "text").write.partitionBy("image_id").text(path))
    return path
