"""Repeated passages across documents, found by chaining shared seeds and aligning the chains.

1. *Seeds.* Every five-word shingle that several documents have is a seed, so that edited
   passages have some as well. A bit array of fixed size rules out nearly all others before
   anything about them is sent. Equal seeds meet in packed buckets, and each occurrence is matched with the one in the
   smallest document only: a passage in n documents gives n matches, not n squared. The
   same is done for longer runs of words that begin with the seed, since a passage may be
   put together from parts that stand singly in smaller documents.
2. *Chains.* The matches of two documents that keep the same order in both form a chain.
   A Fenwick tree over the positions in one document finds the best chain that ends in each
   match, less a cost for the words skipped.
3. *Alignment.* Chains are aligned word by word and extended at both ends while that gains
   matches. Passages that are long and similar enough remain; a chain that joins several of
   them across other text is taken apart.

Documents with equal words are found by a digest first; one of them stands for all.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkloom.llm import wordblocks as wb
from sparkloom.llm.repeated_shingles import bucket_count, repeated_shingles
from sparkloom.llm.selection import measured, without_ids
from sparkloom.session import checkpoint_dir, ship_package

SEED_WORDS = 5
#: Words of the shorter of the two longer runs; the other is as long as the least passage.
RUN_WORDS = 15
LEAST_WORDS = 50
LEAST_SHARE = 0.75
#: Words on either side of a chain that the alignment may take in.
MARGIN = 64
#: Cost of each word that a chain skips, in seeds' words.
SKIP_COST = 0.25
#: Words beyond a segment are taken in while matches outweigh so many times the others; all are tried.
REACH_COSTS = (1, 2)
#: A pair of documents is looked at when its seeds span so many words.
LEAST_SPAN = 10
FLUSH_SEEDS = 1_000_000

_U = np.uint64


def run_ends(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the two ends of every run of equal seeds in a document.

    Only those count, so that a word repeated thousands of times gives two seeds.
    """
    change = np.ones(len(value) + 1, bool)
    change[1:-1] = value[1:] != value[:-1]
    change[bounds] = True
    return change[:-1] | change[1:]


def runs(value: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A 16-bit hash of the ``size`` words from each shingle on; 0 where the document ends before."""
    count, done = len(value), 1
    whole = np.arange(count) + size - SEED_WORDS < np.repeat(bounds[1:], np.diff(bounds))
    while done <= size - SEED_WORDS:
        step = min(done, size - SEED_WORDS + 1 - done)
        value = wb.mix(value * _U(3) + np.append(value[step:], np.zeros(min(step, count), _U)))
        done += step
    return np.where(whole, value % _U(65535) + _U(1), _U(0)).astype(np.uint16)


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, wb.Words]]:
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for lo, hi, data, offsets in wb.blocks(batch.column(1)):
        yield ids[lo:hi], wb.words(data, offsets)


def _digest(found: wb.Words, seed: int) -> np.ndarray:
    """A digest of each document's word sequence."""
    place = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], found.per_doc())
    return wb.sums(wb.mix(found.hashes ^ wb.mix(place.astype(_U) * _U(2) + _U(seed))), found.first)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, found in _word_blocks(batch):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found.per_doc()), pa.array(_digest(found, 1).view(np.int64)),
                 pa.array(_digest(found, 77).view(np.int64))], ["id", "n", "one", "two"])


def _seeder(buckets: int, sizes: tuple[int, int], marked):
    names = ["bucket", "keys", "ids", "places", "short_runs", "long_runs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = wb.Packer(buckets, np.uint32, np.int64, np.int32, np.uint16, np.uint16)
        for batch in batches:
            for ids, found in _word_blocks(batch):
                value, bounds = wb.shingles(found, SEED_WORDS)
                at = np.flatnonzero(run_ends(value, bounds) & marked.value.of(value))
                doc = np.searchsorted(bounds, at, "right") - 1
                packer.add(value[at], value[at] >> _U(32), ids[doc], at - bounds[doc],
                           *(runs(value, bounds, size)[at] for size in sizes))
                if packer.held >= FLUSH_SEEDS:
                    yield from packer.flush(names)
        yield from packer.flush(names)
    return run


def _partners(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence of a key, document and place of one in the smallest document that has the key.

    The first occurrence goes with the first there, the second with the second, and so on.
    """
    order = np.lexsort((place, doc, key))
    key, doc, place = key[order], doc[order], place[order]
    new_key = np.append(True, key[1:] != key[:-1])
    starts, doc_starts = np.flatnonzero(new_key), np.flatnonzero(new_key | np.append(True, doc[1:] != doc[:-1]))
    run, doc_run = np.diff(np.append(starts, len(key))), np.diff(np.append(doc_starts, len(key)))
    rank = np.arange(len(key)) - np.repeat(doc_starts, doc_run)
    most = np.repeat(doc_run[np.searchsorted(doc_starts, starts)], run) - 1
    first = np.repeat(starts, run)
    other, there = np.empty_like(doc), np.empty_like(place)
    other[order], there[order] = doc[first], place[first + np.minimum(rank, most)]
    return other, there


def _matcher(sizes: tuple[int, int]):
    def match(table: pa.Table) -> pa.Table:
        """Every occurrence of a seed, and of the longer runs from it on, with one in the smallest document."""
        key, doc, place, *longer = (
            np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
            for name, kind in (("keys", np.uint32), ("ids", np.int64), ("places", np.int32),
                               ("short_runs", np.uint16), ("long_runs", np.uint16)))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        kept = order[np.append(same, False) | np.append(False, same)] if len(key) else order
        key, doc, place, longer = key[kept].astype(np.int64), doc[kept], place[kept].astype(np.int64), [x[kept] for x in longer]
        parts = []
        if len(key):
            other, there = _partners(key, doc, place)
            keep = doc != other
            parts.append((doc[keep], other[keep], place[keep], there[keep], np.full(keep.sum(), SEED_WORDS)))
            for size, run in zip(sizes, longer):
                some = np.flatnonzero(run)
                if len(some):
                    far, at = _partners(key[some] << 16 | run[some], doc[some], place[some])
                    new = (far != doc[some]) & ((far != other[some]) | (at != there[some]))
                    parts.append((doc[some][new], far[new], place[some][new], at[new], np.full(new.sum(), size)))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
        return pa.table({name: pa.array(x, kind) for name, x, kind in zip(
            ("id", "other", "here", "there", "size"), columns, [pa.int64()] * 2 + [pa.int32()] * 3)})
    return match


def best_chains(here: np.ndarray, there: np.ndarray, size: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Collinear chains of matches of ``size`` words, best first; each a list of ``(here, there, words)``.

    Matches on one diagonal that touch or overlap are one segment. A chain may skip
    words in either text at a cost, and every segment belongs to one chain at most.
    """
    order = np.lexsort((here, here - there))
    here, there, size = here[order].astype(np.int64), there[order].astype(np.int64), size[order]
    # Diagonals are laid one behind the other, so that the furthest end so far is one of the same diagonal.
    shift = np.cumsum(np.append(0, np.diff(here - there) != 0)) * (int((here + size).max()) + 1)
    end = np.maximum.accumulate(here + size + shift)
    cut = np.flatnonzero((np.diff(shift) != 0) | ((here + shift)[1:] > end[:-1])) + 1
    lo, hi = np.append(0, cut), np.append(cut, len(here)) - 1
    long = (end - shift)[hi] - here[lo]
    order = np.lexsort((there[lo], here[lo]))
    a0, b0 = here[lo][order].tolist(), there[lo][order].tolist()
    a1, b1 = (here[lo] + long)[order].tolist(), (there[lo] + long)[order].tolist()
    n = len(a0)
    if n == 1:
        return [[(a0[0], b0[0], a1[0] - a0[0])]]
    places = sorted(set(b1))
    tree: list[tuple[float, int]] = [(-math.inf, -1)] * (len(places) + 1)
    score, came = [0.0] * n, [-1] * n
    waiting, ended = sorted(range(n), key=a1.__getitem__), 0
    for i in range(n):
        while ended < n and a1[waiting[ended]] <= a0[i] + SEED_WORDS - 1 and waiting[ended] < i:
            j = waiting[ended]
            entry = (score[j] + SKIP_COST * (a1[j] + b1[j]), j)
            at = bisect_right(places, b1[j])
            while at <= len(places):
                tree[at] = max(tree[at], entry)
                at += at & -at
            ended += 1
        best, at = (-math.inf, -1), bisect_right(places, b0[i] + SEED_WORDS - 1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - SKIP_COST * (a0[i] + b0[i])
        score[i] = a1[i] - a0[i] + max(0.0, gain)
        came[i] = best[1] if gain > 0 else -1
    chains, used = [], [False] * n
    for i in sorted(range(n), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append((a0[i], b0[i], a1[i] - a0[i]))
            i = came[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for id_, other, matches in zip(batch["id"].to_pylist(), batch["other"].to_pylist(), batch["matches"]):
            pairs = matches.values
            for chain in best_chains(*(pairs.field(x).to_numpy() for x in ("here", "there", "size"))):
                first, last = chain[0], chain[-1]
                if last[0] + last[2] - first[0] >= LEAST_SPAN:
                    a, b = max(0, first[0] - MARGIN), max(0, first[1] - MARGIN)
                    rows.append((id_, other, a, last[0] + last[2] + MARGIN - a, b, last[1] + last[2] + MARGIN - b,
                                 [x - a for x, _, _ in chain], [y - b for _, y, _ in chain], [w for *_, w in chain]))
        columns = list(zip(*rows)) if rows else [[]] * 9
        kinds = [pa.int64()] * 6 + [pa.list_(pa.int32())] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], CHAIN_NAMES)


CHAIN_NAMES = ["id", "other", "from_here", "size_here", "from_there", "size_there", "xs", "ys", "ws"]
CHAIN_SCHEMA = ("id long, other long, from_here long, size_here long, from_there long, size_there long, "
                "xs array<int>, ys array<int>, ws array<int>")


def _reach(equal: np.ndarray, cost: int) -> int:
    """How many words to take in from an end: up to the greatest count of matches less ``cost`` for each other word."""
    if not len(equal):
        return 0
    gain = np.cumsum(np.where(equal, 1, -cost))
    best = int(np.argmax(gain))
    return best + 1 if gain[best] > 0 else 0


def align(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int, int]], least_words: int,
          least_share: float) -> list[tuple[int, int, int, int, int]]:
    """The similar passages along a chain: ``(start a, end a, start b, end b, equal words)`` of each.

    Between two segments the alignment changes from the first one's diagonal to the second
    one's where that keeps the most equal words. A chain that is not similar enough as a
    whole may hold several passages with other text between them: the stretch of segments
    with the most equal words that is similar enough is taken, then the best on either side
    of it, and so on. A stretch may end with its segment or reach beyond it.
    """
    starts, ends, total, end_a, end_b = [], [], 0, 0, 0
    for i, (x, y, w) in enumerate(chain):
        if i:
            lap = max(0, end_a - x, end_b - y)
            x, y, w = x + lap, y + lap, max(0, w - lap)
            room = min(x - end_a, y - end_b)
            if room > 0:
                ahead = np.append(0, np.cumsum(a[end_a: end_a + room] == b[end_b: end_b + room]))
                behind = np.append(0, np.cumsum((a[x - room: x] == b[y - room: y])[::-1]))[::-1]
                total += int((ahead + behind).max())
        back = min(x, y, MARGIN)
        before = (a[x - back: x] == b[y - back: y])[::-1]
        starts += [(x - n, y - n, total - int(before[:n].sum())) for n in (*(_reach(before, c) for c in REACH_COSTS), 0)]
        total += int((a[x: x + w] == b[y: y + w]).sum())
        end_a, end_b = x + w, y + w
        room = min(len(a) - end_a, len(b) - end_b, MARGIN)
        after = a[end_a: end_a + room] == b[end_b: end_b + room]
        ends += [(end_a + n, end_b + n, total + int(after[:n].sum())) for n in (*(_reach(after, c) for c in REACH_COSTS), 0)]

    start, end = np.array(starts), np.array(ends)
    each = len(end) // len(chain)
    found, parts = [], [(0, len(end))]
    while parts:
        lo, hi = parts.pop()
        if lo >= hi or end[lo:hi, 2].max() - start[lo:hi, 2].min() < least_share * least_words:
            continue
        best = (0, 0, 0)
        for i in range(lo, hi):
            if end[lo:hi, 2].max() - start[i:hi, 2].min() <= best[0]:
                break
            size_a, size_b, equal = (end[i - i % each: hi] - start[i]).T
            good = (size_a >= least_words) & (equal >= least_share * np.maximum(size_a, size_b))
            if good.any():
                j = int(np.argmax(np.where(good, equal, -1)))
                best = max(best, (int(equal[j]), -i, i - i % each + j))
        if best[0]:
            i, j = -best[1], best[2]
            found.append((*starts[i][:2], *ends[j][:2], best[0]))
            parts += [(lo, i - i % each), (j - j % each + each, hi)]
    return [(s, e, t, f, equal) for s, t, e, f, equal in found]


def _aligner(least_words: int, least_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                a, b = np.frombuffer(r["words_here"], np.uint32), np.frombuffer(r["words_there"], np.uint32)
                for s, e, t, f, equal in align(a, b, list(zip(r["xs"], r["ys"], r["ws"])), least_words, least_share):
                    rows.append((r["id"], r["from_here"] + s, e - s, r["other"], r["from_there"] + t, f - t,
                                 equal / max(e - s, f - t)))
            columns = list(zip(*rows)) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:6]]
                                             + [pa.array(columns[6], pa.float64())], PASSAGE_NAMES)
    return run


PASSAGE_NAMES = ["id", "first_word", "n_words", "other_id", "other_first_word", "other_n_words", "similarity"]
PASSAGE_SCHEMA = ("id long, first_word long, n_words long, other_id long, other_first_word long, other_n_words long, "
                  "similarity double")


def _word_writer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, found in _word_blocks(batch):
            short, at = (found.hashes >> _U(32)).astype(np.uint32), found.first.tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()),
                 pa.array([short[lo:hi].tobytes() for lo, hi in zip(at[:-1], at[1:])], pa.binary())], ["id", "items"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS,
                      least_share: float = LEAST_SHARE) -> DataFrame:
    """Passages of at least ``least_words`` words that a document with a smaller id has as well.

    Returns ``doc_id, first_word, n_words, other_id, other_first_word, other_n_words,
    similarity``, in words split at white space; similarity is the share of equal words,
    ignoring the case of A-Z. A passage in many documents is returned once for each but the
    smallest; a document may overlap with several others. Passages repeated within one
    document only are not looked for. Null and empty texts and null ids have none. Rows that
    repeat an id are taken as copies of one document if their texts are equal; ids should be
    unique otherwise.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    facts = docs.mapInArrow(_summarise, "id long, n long, one long, two long").checkpoint()
    words = facts.agg(F.sum("n")).first()[0] or 0
    group = ["n", "one", "two"]
    twins = (facts.where(F.col("n") >= least_words)
             .join(facts.groupBy(*group).agg(F.min("id").alias("keep")), group).where("id != keep")
             .select("id", "keep", "n").distinct().checkpoint())

    docs = without_ids(docs, twins, "id")
    sizes, buckets = (RUN_WORDS, max(RUN_WORDS, least_words)), bucket_count(words)
    marked = repeated_shingles(docs, SEED_WORDS, words)
    met = (docs.mapInArrow(_seeder(buckets, sizes, marked), "bucket long, keys binary, ids binary, places binary, "
                                                            "short_runs binary, long_runs binary")
           .groupBy("bucket").applyInArrow(_matcher(sizes), "id long, other long, here int, there int, size int")
           .groupBy("id", "other").agg(F.collect_list(F.struct("here", "there", "size")).alias("matches"))
           .where(F.expr("array_max(transform(matches, m -> m.here + m.size))") - F.array_min("matches.here")
                  >= LEAST_SPAN + SEED_WORDS))
    chains = met.mapInArrow(_chain, CHAIN_SCHEMA).checkpoint()
    marked.destroy()

    named = measured(chains.select(F.explode(F.array("id", "other")).alias("id")).distinct())
    texts = docs.join(named, "id", "left_semi").mapInArrow(_word_writer, "id long, items binary").dropDuplicates(["id"])
    cut = lambda x: F.expr(f"substring(items, cast(4 * from_{x} + 1 as int), cast(4 * size_{x} as int))")
    aligned = (chains.join(texts, "id").withColumn("words_here", cut("here")).drop("items")
               .join(texts.withColumnRenamed("id", "other"), "other").withColumn("words_there", cut("there"))
               .select(*CHAIN_NAMES, "words_here", "words_there")
               .mapInArrow(_aligner(least_words, least_share), PASSAGE_SCHEMA))
    # Of two documents, the larger id has the repeated passage.
    turned = aligned.select(*[F.when(F.col("id") > F.col("other_id"), F.col(a)).otherwise(F.col(b)).alias(a)
                              for a, b in zip(PASSAGE_NAMES[:6], PASSAGE_NAMES[3:6] + PASSAGE_NAMES[:3])], "similarity")
    whole = twins.select("id", F.lit(0).cast("long"), "n", "keep", F.lit(0).cast("long"), "n", F.lit(1.0))
    return turned.distinct().union(whole).withColumnRenamed("id", id_col)


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            found = wb.words(data, np.array([0, len(data)]))
            gone = np.zeros(len(data) + 1, np.int64)
            for s in spans:
                lo, hi = s["first_word"], min(s["first_word"] + s["n_words"], len(found.starts))
                if lo < hi:
                    gone[found.starts[lo]] += 1
                    gone[found.ends[hi - 1]] -= 1
            texts.append(data[np.cumsum(gone)[:-1] == 0].tobytes().decode())
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages cut from their texts; all columns and rows are kept.

    Texts without a passage are left as they are, and only the others move to Python.
    """
    ship_package(docs.sparkSession)
    spans = measured(passages.groupBy(F.col(id_col).alias("span_id")).agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("spans")))
    joined = docs.select(F.struct(*docs.columns).alias("row")).join(spans, F.col(f"row.{id_col}") == F.col("span_id"), "left")
    changed = (joined.where("spans is not null").select("row", F.col("row")[text_col].alias("text"), "spans")
               .mapInArrow(_cutter, T.StructType([T.StructField("row", docs.schema), T.StructField("text", T.StringType())]))
               .select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]))
    return joined.where("spans is null").select("row.*").unionByName(changed)
