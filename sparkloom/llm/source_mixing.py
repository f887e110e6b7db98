"""Mixes the sources of a corpus to target weights, in DataFrame functions only.

1. *Targets.* Each source has a weight. The words of the mix are shared out by weight, but
   no source gives more than a fixed multiple of what it has; what it can't give goes to
   the others (:func:`source_targets`).
2. *Blocks.* Documents are dealt to blocks of their source by a hash, so that the blocks
   already lie in random order. A source that is used more than once is dealt anew each
   time. Documents longer than a block are taken in parts, and the last one that a source
   gives may be cut, so that targets are met to the word.
3. *Splitting tree.* The blocks that all sources give are split between two halves of the
   output shards, these between their halves, and so on. How many blocks of each source go
   left is drawn from the multivariate hypergeometric distribution: just what shuffling all
   blocks would give, without moving any. The quotas are exact at every node.
4. *Drawing.* Each shard takes the next blocks of each source up to its quota, and its
   documents are shuffled by a hash.

All draws depend on a seed and on the documents only, so a rerun gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkloom.llm.selection import measured
from sparkloom.session import checkpoint_dir

WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and how often a source may be used at most.
TOTAL_SHARE = 1.5
MOST_USES = 2.0
BLOCK_WORDS = 1 << 16
SHARD_WORDS = 1 << 22
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
#: Blocks whose words are summed together before the sums are added up.
RUN_BLOCKS = 1024
#: Tree levels that one task splits before the nodes are dealt to several.
FIRST_LEVELS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """``row, id, source, size, mark`` for each row of ``docs``: words in the text, and a hash of it.

    A null text has no words. The texts are read once; the result is a written table.
    """
    checkpoint_dir(docs.sparkSession)
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(text_col).alias("mark")).checkpoint()


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_uses: float = MOST_USES) -> DataFrame:
    """``source, number, source_size, target``: the words that the mix takes of each source.

    Sources are numbered from 0 by code point, null last, and weigh ``weights`` in turn. A
    target is the source's weight times one common level, or ``most_uses`` times its size if
    that is less; the level is such that the targets add up to ``total_share`` of all words.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room_by_weight", "number")
    numbered = (sources.withColumn("number", F.row_number().over(by_name) - 1)
                .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   F.col("number") % len(weights) + 1))
                .withColumn("room", most_uses * F.col("source_size"))
                .withColumn("room_by_weight", F.col("room") / F.col("weight")))
    # With the sources that reach their limit first in front, each cut between those at the
    # limit and the rest gives a level; the true one is the greatest.
    full = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    total = total_share * F.sum("source_size").over(everything)
    return (numbered.withColumn("level", (total - full) / rest).withColumn("level", F.max("level").over(everything))
            .select("source", "number", "source_size",
                    F.least("room", F.col("weight") * F.col("level")).alias("target")))


def hypergeometric(total: Column, good: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` balls are good, where ``good`` of ``total`` are.

    The value at ``chance`` (0 to 1) of the distribution. Its terms are summed up from twelve
    deviations below the mean to twelve above, beyond which doubles can't tell the difference.
    """
    def inverse(p: Column) -> Column:
        step = lambda acc, k: F.struct(
            (acc["term"] * (p["good"] - k) * (p["drawn"] - k) / ((k + 1) * (p["total"] - p["good"] - p["drawn"] + k + 1.0)))
            .alias("term"), (acc["sum"] + acc["term"]).alias("sum"),
            F.when(acc["sum"] + acc["term"] < acc["aim"], k + 1).otherwise(acc["at"]).alias("at"), acc["aim"].alias("aim"))
        start = lambda aim: F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"), p["low"].alias("at"), aim.alias("aim"))
        terms = F.sequence(p["low"], p["high"])
        whole = F.aggregate(terms, start(F.lit(0.0)), step)["sum"]
        return F.least(F.aggregate(terms, start(whole * chance), step)["at"], p["high"])

    share = good / F.greatest(total, F.lit(1))
    mean = drawn * share
    reach = 12 + 12 * F.sqrt(mean * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1)))
    low = F.greatest(F.lit(0), drawn - total + good, F.floor(mean - reach)).cast("long")
    high = F.least(drawn, good, F.ceil(mean + reach)).cast("long")
    return _let(F.struct(total.alias("total"), good.alias("good"), drawn.alias("drawn"), low.alias("low"), high.alias("high")), inverse)


def _left_quotas(quotas: Column, room: Column, node: Column, seed: int) -> Column:
    """Blocks of each source among ``room`` blocks drawn from all: one source after the other."""
    def draw(acc: Column, quota: Column) -> Column:
        chance = (F.pmod(F.xxhash64(F.lit(seed), node, F.size(acc["taken"])), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return _let(hypergeometric(acc["left"], quota, acc["room"], chance), lambda n: F.struct(
            (acc["left"] - quota).alias("left"), (acc["room"] - n).alias("room"), F.concat(acc["taken"], F.array(n)).alias("taken")))

    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    start = F.struct(total.alias("left"), room.cast("long").alias("room"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(quotas, start, draw)["taken"]


def shard_quotas(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """``shard, number, first, quota``: which of each source's blocks each shard takes.

    ``quotas`` has ``number`` (from 0, without gaps) and ``quota`` for each source. A shard
    takes ``quota`` blocks from ``first`` on. Shards get equal numbers of blocks, but for rounding.
    """
    listed = F.array_sort(F.collect_list(F.struct("number", F.col("quota").cast("long").alias("quota"))))
    nodes = quotas.agg(listed.alias("all")).select(
        F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("shards"), F.col("all.quota").alias("quotas"),
        F.transform("all", lambda q: F.lit(0).cast("long")).alias("firsts"))
    add = lambda x, y: F.zip_with(x, y, lambda a, b: a + b)
    child = lambda shard, shards, quotas, firsts: F.struct(
        shard.alias("shard"), shards.alias("shards"), quotas.alias("quotas"), firsts.alias("firsts"))
    for level in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        if level == FIRST_LEVELS:
            nodes = nodes.repartition(F.col("shard"))
        shard, count, held, firsts = (F.col(c) for c in ("shard", "shards", "quotas", "firsts"))
        half = F.floor(count / 2)
        room = F.floor(F.aggregate(held, F.lit(0).cast("long"), lambda a, q: a + q) * half / count)
        node = F.struct(shard, count)
        halves = _let(_left_quotas(held, room, node, seed), lambda left: F.array(
            child(shard, half, left, firsts),
            child(shard + half, count - half, F.zip_with(held, left, lambda a, b: a - b), add(firsts, left))))
        nodes = nodes.select(F.explode(F.when(count > 1, halves).otherwise(F.array(child(shard, count, held, firsts))))
                             .alias("node")).select("node.*")
    return (nodes.select("shard", F.posexplode(F.arrays_zip("firsts", "quotas")).alias("number", "part"))
            .select("shard", "number", F.col("part.firsts").alias("first"), F.col("part.quotas").alias("quota")))


def mix(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
        seed: int = SEED) -> DataFrame:
    """The mix: ``shard, position, row, id, source, use, first_word, n_words``, one row for each part of a document.

    ``sized`` comes from :func:`sized_documents` and ``targets`` from :func:`source_targets`.
    Each source gives its target, rounded to whole words. ``use`` counts from 0 how often the
    source has been gone through before; within a use no word is taken twice. Documents
    without words aren't in the mix.
    """
    checkpoint_dir(sized.sparkSession)
    facts = measured(targets.select(F.col("source").alias("name"), "number", "source_size", "target"))
    size, take = F.col("source_size"), F.round("target").cast("long")
    uses = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((take - 1) / size)))
    blocks = F.ceil(size / block_words)
    place = F.pmod(F.xxhash64(F.lit(seed), "use", "id", "source", "mark", "first_word"), blocks)
    parts = (sized.where("size > 0").join(facts, F.col("source").eqNullSafe(F.col("name"))).where(take > 0)
             .withColumn("use", uses)
             .withColumn("first_word", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_words).cast("long"))))
             .select("row", "id", "source", "number", "use", "first_word", "mark",
                     F.least(F.lit(block_words), F.col("size") - F.col("first_word")).alias("n_words"),
                     (take - F.col("use") * size).alias("wanted"), (F.col("use") * blocks + place).alias("block")))

    run = F.floor(F.col("block") / RUN_BLOCKS)
    summed = (parts.groupBy("number", "use", "wanted", "block").agg(F.sum("n_words").alias("words"))
              .withColumn("run", run).checkpoint())
    before = lambda *keys: Window.partitionBy("number", "use", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    runs = summed.groupBy("number", "use", "run").agg(F.sum("words").alias("words")).select(
        "number", "use", "run", F.coalesce(F.sum("words").over(before("run")), F.lit(0)).alias("run_start"))
    starts = (summed.join(runs, ["number", "use", "run"])
              .withColumn("block_start", F.col("run_start") + F.coalesce(F.sum("words").over(before("run", "block")), F.lit(0)))
              .where("block_start < wanted").select("number", "block", "block_start").checkpoint())

    quotas = (targets.select("number").join(starts.groupBy("number").agg((F.max("block") + 1).alias("quota")), "number", "left")
              .fillna(0, "quota"))
    shards = max(1, math.ceil((starts.count() * block_words) / shard_words))
    dealt = (shard_quotas(quotas, shards, seed).where("quota > 0")
             .select("shard", "number", F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1)).alias("block")))

    in_block = (Window.partitionBy("number", "block").orderBy(F.xxhash64(F.lit(seed), "id", "mark", "first_word"), "row", "first_word")
                .rowsBetween(Window.unboundedPreceding, -1))
    drawn = (parts.join(starts.join(dealt, ["number", "block"]), ["number", "block"])
             .withColumn("left", F.col("wanted") - F.col("block_start") - F.coalesce(F.sum("n_words").over(in_block), F.lit(0)))
             .where("left > 0").withColumn("n_words", F.least("left", "n_words")))
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "shard", "use", "id", "mark", "first_word"), "row", "first_word", "use")
    return drawn.select("shard", (F.row_number().over(shuffled) - 1).alias("position"), "row", "id", "source", "use",
                        "first_word", "n_words")


def mixed_shares(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 **settings) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``: what the mix takes of each.

    ``taken`` counts words, those taken twice doubly. Rows that repeat an id are documents of
    their own. A null source is a source; other columns are ignored. ``settings`` go to :func:`mix`.
    """
    sized = sized_documents(docs, id_col, text_col, source_col)
    targets = source_targets(sized).checkpoint()
    taken = mix(sized, targets, **settings).groupBy("row").agg(F.sum("n_words").alias("taken"))
    facts = measured(targets.select(F.col("source").alias("name"), "source_size", "target"))
    return (sized.join(taken, "row", "left").join(facts, F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
