"""Exact Jaccard self-join of documents over their five-word shingles.

Two documents link when ``100 * |A & B| >= percent * |A | B|``. The join finds every
link and never forms the pairs of a group of copies:

1. *Profile.* Each text gives its shingle set's size, a 128-bit digest and a hashed
   bitmap whose width follows the size band of the set. Documents with equal digests are
   linked in a star.
2. *Tiles.* In one fixed order of all shingles (those of a single document first, then rare
   before frequent), two linked sets share a shingle among the first
   ``n - ceil(percent * n / 100) + 1`` of each. Those shingles deal the documents to tiles.
   A document with enough shingles of its own is in none. The shingles travel as packed
   arrays, one row for each bucket and task.
3. *First pass.* Every document of a tile meets the tile's most central one. The sizes
   and the bit counts of the two bitmaps bound the overlap from above; pairs that stay
   possible are settled by intersecting the sorted shingle arrays.
4. *Second pass.* Within a tile only documents that are still in different components can
   add anything, so just these are compared, again by size band and bitmap first. Those with a
   possible partner meet again with their shingles, and only links that join components are
   returned: many texts just short of a link are compared, but their pairs are never rows.

How frequent a shingle is only decides its place in the order. A shingle that the bounded
list of frequent ones leaves out costs time, never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.llm import wordblocks as wb
from sparkloom.llm.repeated_shingles import Marks, bucket_count, repeated_shingles
from sparkloom.llm.selection import measured, without_ids
from sparkloom.operators.components import component_labels
from sparkloom.session import checkpoint_dir, ship_package

SHINGLE_WORDS = 5
PERCENT = 75
#: A shingle in more sets than this counts as frequent; so many frequent ones are ranked.
FREQUENT = 32
MOST_FREQUENT = 1_000_000
#: Least width of a bitmap; wider ones bound the overlap more tightly.
BITS_PER_SHINGLE = 8
FLUSH_SHINGLES = 1_000_000
#: Most documents compared at once by bitmap, and about the most shingles intersected at once.
TILE_ROWS = 2048
TILE_SHINGLES = 2_000_000

_U = np.uint64


def prefix_length(n, percent: int):
    """How many of a set's first shingles must be looked at to meet every partner."""
    return n + (-percent * n) // 100 + 1


def _bitmap(values: np.ndarray) -> bytes:
    width = max(64, 1 << int(BITS_PER_SHINGLE * len(values) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(values & _U(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def overlap_bound(a: np.ndarray, b: np.ndarray, size_a, size_b):
    """Upper bound of ``|A & B|`` from two bitmaps (bytes on the last axis) and the sizes.

    Each bit that only one side has stands for at least one shingle that only it has. A
    wider bitmap is folded onto the narrower one first.
    """
    while a.shape[-1] > b.shape[-1]:
        a = a[..., : a.shape[-1] // 2] | a[..., a.shape[-1] // 2:]
    while b.shape[-1] > a.shape[-1]:
        b = b[..., : b.shape[-1] // 2] | b[..., b.shape[-1] // 2:]
    a, b = (np.ascontiguousarray(x).view(_U) for x in (a, b))
    only_a = np.bitwise_count(a & ~b).sum(-1, dtype=np.int64)
    only_b = np.bitwise_count(b & ~a).sum(-1, dtype=np.int64)
    return np.minimum(size_a - only_a, size_b - only_b)


def _linked(overlap, size_a, size_b, percent: int):
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(ids, distinct shingles, bounds)`` for each block of a batch of (id, text) rows."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for lo, hi, data, offsets in wb.blocks(batch.column(1)):
        values, bounds = wb.distinct(*wb.shingles(wb.words(data, offsets), k))
        yield ids[lo:hi], values, bounds


def _digests(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return wb.sums(wb.mix(values), bounds), wb.sums(wb.mix(values ^ _U(0xA5A5A5A5A5A5A5A5)), bounds)


def _profiler(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values, bounds in _sets(batch, k):
                one, two = _digests(values, bounds)
                at = bounds.tolist()
                bits = [_bitmap(values[lo:hi]) if hi > lo else b"" for lo, hi in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64(), from_pandas=True), pa.array(np.diff(bounds), pa.int64()),
                     pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(bits, pa.binary())],
                    ["id", "n", "one", "two", "bits"])
    return run


def profile(docs: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """``id, n, one, two, bits`` for each row of ``(id, text)``: set size, digest and bitmap."""
    return docs.mapInArrow(_profiler(k), "id long, n long, one long, two long, bits binary")


def _shared_sets(batch: pa.RecordBatch, k: int, percent: int, marks: Marks) -> Iterator[tuple]:
    """``(ids, shingles, bounds, places)`` for each block, of the shingles that other documents may have.

    In the order of all shingles those of one document come first. ``places`` says how many
    of a document's other shingles belong to its prefix; where that is none, nothing can
    link it, and it has no shingles here.
    """
    for ids, values, bounds in _sets(batch, k):
        n = np.diff(bounds)
        shared = marks.of(values)
        count = wb.sums(shared.astype(np.int64), bounds)
        places = np.where(n > 0, np.maximum(prefix_length(n, percent) - (n - count), 0), 0)
        kept = shared & np.repeat(places > 0, n)
        yield ids, values[kept], np.concatenate([[0], np.cumsum(kept)])[bounds], places


def _counter(k: int, percent: int, buckets: int, marked):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            if held:
                values, times = np.unique(np.concatenate(held), return_counts=True)
                held.clear()
                packer = wb.Packer(buckets, _U, np.uint32)
                packer.add(values, values, times)
                yield from packer.flush(["bucket", "values", "times"])

        for batch in batches:
            for _, values, _, _ in _shared_sets(batch, k, percent, marked.value):
                held.append(values)
                if sum(map(len, held)) >= FLUSH_SHINGLES:
                    yield from counted()
        yield from counted()
    return run


def _heavy(table: pa.Table) -> pa.Table:
    """The frequent shingles of one bucket with their counts."""
    values = np.concatenate([np.frombuffer(x, _U) for x in table["values"].to_pylist()])
    times = np.concatenate([np.frombuffer(x, np.uint32) for x in table["times"].to_pylist()])
    order = np.argsort(values)
    values, times = values[order], times[order].astype(np.int64)
    at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    total = np.add.reduceat(times, at)
    keep = total > FREQUENT
    return pa.table({"value": values[at][keep].view(np.int64), "times": total[keep]})


def frequent_shingles(docs: DataFrame, k: int, percent: int, buckets: int, marked) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and how many of the sets that may link have each."""
    packed = docs.mapInArrow(_counter(k, percent, buckets, marked), "bucket long, values binary, times binary")
    heavy = (packed.groupBy("bucket").applyInArrow(_heavy, "value long, times long")
             .orderBy(F.desc("times"), "value").limit(MOST_FREQUENT).toArrow())
    values = heavy["value"].to_numpy().view(_U)
    order = np.argsort(values)
    return values[order], heavy["times"].to_numpy()[order]


def _prefixer(k: int, percent: int, buckets: int, marked, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = shared.value
        packer = wb.Packer(buckets, np.uint32, np.int64)
        for batch in batches:
            for ids, values, bounds, places in _shared_sets(batch, k, percent, marked.value):
                rank = np.zeros(len(values), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                    rank = np.where(known[at] == values, times[at], 0)
                doc = wb.owners(bounds)
                values = values[np.lexsort((values, rank, doc))]
                taken = np.arange(len(values)) - bounds[doc] < places[doc]
                packer.add(values[taken], (values[taken] >> _U(32)).astype(np.uint32), ids[doc[taken]])
                if packer.held >= FLUSH_SHINGLES:
                    yield from packer.flush(["bucket", "keys", "ids"])
        yield from packer.flush(["bucket", "keys", "ids"])
    return run


def _tiles(table: pa.Table) -> pa.Table:
    """The tiles of one bucket that hold several documents: ``tile, id, pivot, rows``.

    Tiles of the same documents are returned once. The pivot is the member that lies in the
    most tiles of the bucket: the text that the others were most likely made from.
    """
    keys = np.concatenate([np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()])
    ids = np.concatenate([np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    kept = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    keys, ids = keys[kept], ids[order][kept]
    if not len(keys):
        none = np.zeros(0, np.int64)
        return pa.table({"tile": none, "id": none, "pivot": none, "rows": none})
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    tile = np.add.reduceat(wb.mix(ids.view(_U)), at)
    rows = np.diff(np.concatenate([at, [len(keys)]]))
    members, number, count = np.unique(ids, return_inverse=True, return_counts=True)
    by_count = np.lexsort((members, -count))
    rank = np.empty(len(members), np.int64)
    rank[by_count] = np.arange(len(members))
    pivot = members[by_count[np.minimum.reduceat(rank[number], at)]]
    _, first = np.unique(tile, return_index=True)
    chosen = np.zeros(len(at), bool)
    chosen[first] = True
    pick = np.repeat(chosen, rows)
    return pa.table({"tile": np.repeat(tile, rows)[pick].view(np.int64), "id": ids[pick],
                     "pivot": np.repeat(pivot, rows)[pick],
                     "rows": np.repeat(rows, rows)[pick].astype(np.int64)})


def _bound_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            na, nb = batch["na"].to_numpy(), batch["nb"].to_numpy()
            keep = [_linked(overlap_bound(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8), p, q), p, q, percent)
                    for x, y, p, q in zip(batch["bits_a"].to_pylist(), batch["bits_b"].to_pylist(), na, nb)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _tile_hopefuls(percent: int):
    """Documents of a tile that may link one in a different component, by size and bitmap.

    One of each such pair lies outside the tile's commonest component, so only those
    documents are taken in turn.
    """
    def run(table: pa.Table) -> pa.Table:
        side, size, ids, label = (table[c].to_numpy() for c in ("side", "n", "id", "label"))
        crossing = table["p"][0].as_py() != table["q"][0].as_py()
        bits = table["bits"].to_pylist()
        width = np.array([len(x) for x in bits])
        stacks = {w: (rows := np.flatnonzero(width == w),
                      np.frombuffer(b"".join(bits[r] for r in rows), np.uint8).reshape(len(rows), w))
                  for w in np.unique(width).tolist()}
        names, count = np.unique(label, return_counts=True)
        common = label == names[count.argmax()]
        hopeful = np.zeros(len(ids), bool)
        for r in np.flatnonzero(~common).tolist():
            near = (label != label[r]) & (common | (ids > ids[r])) & (
                100 * np.minimum(size, size[r]) >= percent * np.maximum(size, size[r]))
            if crossing:
                near &= side != side[r]
            if not near.any():
                continue
            own = np.frombuffer(bits[r], np.uint8)[None, :]
            for w in {width[r], 2 * width[r], width[r] // 2} & stacks.keys():
                rows, stack = stacks[w]
                chosen = near[rows]
                rows = rows[chosen]
                bound = overlap_bound(own, stack[chosen], size[r], size[rows])
                rows = rows[_linked(bound, size[r], size[rows], percent)]
                hopeful[rows] = True
                hopeful[r] |= len(rows) > 0
        return table.select(["tile", "id", "label", "n"]).filter(pa.array(hopeful))
    return run


def _tile_links(percent: int):
    """Links that join the components of a tile's documents, by intersecting their shingles.

    Components that a link has joined are one from then on, so there are fewer links than documents.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, label = table["id"].to_numpy(), table["label"].to_numpy().copy()
        sets = [np.frombuffer(x.as_buffer(), _U) for x in table["items"]]
        size = np.array([len(x) for x in sets])
        starts = np.cumsum(size) - size
        values, item = np.unique(np.concatenate(sets), return_inverse=True)
        names, count = np.unique(label, return_counts=True)
        out: list[tuple[int, int]] = []
        for r in np.flatnonzero(label != names[count.argmax()]).tolist():
            own = np.zeros(len(values), bool)
            own[item[starts[r]: starts[r] + size[r]]] = True
            overlap = np.add.reduceat(own[item], starts, dtype=np.int64)
            rows = np.flatnonzero(_linked(overlap, size[r], size, percent) & (label != label[r]))
            joined, first = np.unique(label[rows], return_index=True)
            out += [(int(ids[r]), int(ids[x])) for x in rows[first]]
            label[np.isin(label, joined)] = label[r]
        a, b = np.array(out, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return run


def _squares(members: DataFrame, parts: Column) -> DataFrame:
    """Deals each tile's rows to ``parts``, and copies them so that any two of a tile meet in one ``(tile, p, q)``."""
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumns({"p": F.least("own", "other"), "q": F.greatest("own", "other"),
                          "side": (F.col("own") > F.col("other")).cast("int")}).drop("own", "other"))


def _set_writer(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values, bounds in _sets(batch, k):
                at = bounds.tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()),
                     pa.array([values[lo:hi].tobytes() for lo, hi in zip(at[:-1], at[1:])], pa.binary())],
                    ["id", "items"])
    return run


def _intersect(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["items_a"], batch["items_b"]):
                x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                keep.append(bool(_linked(int((both[1:] == both[:-1]).sum()), len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def shingle_sets(ids: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """``id, items``, the sorted shingles of the whole texts that ``ids`` names. Only those texts are read on."""
    named = measured(ids.distinct())
    return docs.join(named, "id", "left_semi").select("id", "text").mapInArrow(_set_writer(k), "id long, items binary")


def linked_pairs(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that truly link, by intersecting the sorted shingles of whole texts."""
    sets = shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, k)
    side = lambda x: sets.select(F.col("id").alias(x), F.col("items").alias(f"items_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "items_a", "items_b").mapInArrow(
        _intersect(percent), "a long, b long")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       k: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    A text that is null, empty or blank has no shingles and links with nothing. Fewer than
    ``k`` words form one shingle. Rows that repeat an id are one document of the graph and
    each returned; a null id is returned with a null component. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    facts = profile(docs, k).checkpoint()
    total = facts.agg(F.sum("n")).first()[0] or 0
    real = facts.where("n > 0 and id is not null")
    firsts = real.groupBy("n", "one", "two").agg(F.min("id").alias("b"))
    twins = (real.join(firsts, ["n", "one", "two"]).where("id != b").select(F.col("id").alias("a"), "b")
             .distinct().checkpoint())
    # An id that comes again with another text may be a copy here and the first of its kind there.
    copies = twins.select(F.col("a").alias("id")).join(firsts.select(F.col("b").alias("id")), "id", "left_anti")
    texts = without_ids(docs.where("id is not null"), copies, "id")
    buckets = bucket_count(total)

    marked = repeated_shingles(texts, k, total)
    known = spark.sparkContext.broadcast(frequent_shingles(texts, k, percent, buckets, marked))
    tiles = (texts.mapInArrow(_prefixer(k, percent, buckets, marked, known), "bucket long, keys binary, ids binary")
             .groupBy("bucket").applyInArrow(_tiles, "tile long, id long, pivot long, rows long")
             .distinct().checkpoint())
    marked.destroy()
    known.destroy()

    side = lambda x: real.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("bits").alias(f"bits_{x}"))
    near = F.expr(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
    met = (tiles.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
           .join(side("a"), "a").join(side("b"), "b").where(near)
           .mapInArrow(_bound_pairs(percent), "a long, b long").distinct().checkpoint())
    labels = component_labels(twins.unionByName(linked_pairs(met, texts, k, percent)), "a", "b").checkpoint()

    members = (tiles.where("rows > 2").join(labels, tiles["id"] == labels["node"], "left")
               .select("tile", "id", "rows", F.coalesce("label", "id").alias("label")))
    open_tiles = members.groupBy("tile").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo != hi")
    later = (_squares(members.join(open_tiles.select("tile"), "tile", "left_semi"), F.ceil(F.col("rows") / TILE_ROWS).cast("int"))
             .join(real.select("id", "n", "bits").dropDuplicates(["id"]), "id")
             .groupBy("tile", "p", "q").applyInArrow(_tile_hopefuls(percent), "tile long, id long, label long, n long")
             .distinct().checkpoint())
    sizes = later.groupBy("tile").agg(F.sum("n").alias("held"))
    more = (_squares(later.drop("n").join(sizes, "tile"), F.ceil(F.col("held") / TILE_SHINGLES).cast("int"))
            .select("tile", "p", "q", "id", "label").join(shingle_sets(later.select("id"), texts, k), "id")
            .groupBy("tile", "p", "q").applyInArrow(_tile_links(percent), "a long, b long"))
    joined = component_labels(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more),
                              "a", "b")
    return (facts.join(joined, facts["id"] == joined["node"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("label", "id").alias("component_id")))
