"""Groups the spelling variants of a corpus' words around their usual forms.

Words that differ by one letter are found with an index of variable-length grams:

1. *Dictionary.* A gram of two letters that is rare in the vocabulary stays as it is; a
   frequent one is told apart further by the letter after it. So no list gets long because
   of a common pair of letters.
2. *Decomposition.* A word is cut into the dictionary's grams, the longest at each place,
   less those that lie within another.
3. *Affected grams.* For each gram, the places are known where one edit can change it or
   take it out of the decomposition. These bounds cut a word into zones: an edit in a zone
   leaves a gram before it and a gram behind it, and the text beyond them, as they are.
4. *Merging and check.* The lists of the two grams are merged by looking up both at once,
   for one zone after the other. The words found are compared by edit distance.

A word's form is its most frequent near word, if that is clearly more frequent; following
forms leads to the root of a group of variants.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.session import checkpoint_dir, ship_package

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: How many times as frequent as a word its form must be.
FORM_RATIO = 2
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Grams of two letters in more places than this are made longer. Letters being few, so are these grams.
FREQUENT = 16
LONGEST_GRAM = 3
#: Letters of a zone, and the most that can lie between its front and its back part in a near word.
ZONE_LETTERS = 3
MOST_BETWEEN = 6
END = "$"
#: Different words that a task holds before it hands on their counts.
HELD_WORDS = 500_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str | None) -> list[str]:
    """The runs of Latin letters in a text, with A-Z in lower case."""
    return LETTERS.findall((text or "").encode("utf-8", "replace").translate(_LOWER).decode())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def counted() -> pa.RecordBatch:
        kept = {w: n for w, n in held.items() if len(w) >= LEAST_LETTERS}
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            held.update(words_of(text.as_py()))
            if len(held) >= HELD_WORDS:
                yield counted()
    yield counted()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` of all words of at least ``LEAST_LETTERS`` letters. Null texts have none."""
    ship_package(docs.sparkSession)
    return (docs.select(F.col(text_col).cast("string")).mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def frequent_pairs(words: DataFrame) -> set[str]:
    """Pairs of letters, the end of a word included, that occur in the vocabulary more than ``FREQUENT`` times."""
    places = F.sequence(F.lit(1), F.length("word"))
    pairs = F.transform(places, lambda i: F.substring(F.concat("word", F.lit(END)), i, F.lit(2)))
    counted = words.select(F.explode(pairs).alias("pair")).groupBy("pair").count().where(F.col("count") > FREQUENT)
    return {r["pair"] for r in counted.collect()}


def grams(word: str, frequent: set[str]) -> list[tuple[int, int]]:
    """``(start, end)`` of the word's variable-length grams; the last ones include its end."""
    text, found, reached = word + END, [], 0
    for start in range(len(word)):
        end = min(start + (LONGEST_GRAM if text[start: start + 2] in frequent else 2), len(text))
        if end > reached:
            found.append((start, end))
            reached = end
    return found


def fronts_and_backs(found: list[tuple[int, int]], length: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Ends of the front parts, and for each back part where it starts and where edits must stop.

    A gram from ``start`` depends on no letter after ``start + 2``, so the text up to there is
    a front part for all edits behind it. A gram up to ``end`` depends on none before ``end - 3``:
    there another gram could begin that holds it. An edit before that place leaves the text
    from the gram on as a back part. The empty parts are the first front and the last back.
    """
    fronts = [0, *(start + LONGEST_GRAM for start, _ in found if start + LONGEST_GRAM <= length)]
    return fronts, [*((start, end - LONGEST_GRAM) for start, end in found), (length, length)]


def zones(fronts: list[int], backs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``(end of the front, start of the back)`` of zones that together hold every edit."""
    found, front = [], 0
    while True:
        ahead = [f for f in fronts if front < f <= front + ZONE_LETTERS] or [f for f in fronts if f > front][:1]
        back, limit = next((b for b in backs if ahead and b[1] >= ahead[-1]), backs[-1])
        found.append((front, back))
        if back == backs[-1][0]:
            return found
        front = ahead[-1]


def _lister(frequent: set[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, asked = [], []
            for word in batch["word"].to_pylist():
                fronts, backs = fronts_and_backs(grams(word, frequent), len(word))
                asked.append([f"{word[:f]}_{word[b:]}" for f, b in zones(fronts, backs)])
                lists.append([f"{word[:f]}_{word[b:]}" for f in fronts for b, _ in backs if f <= b <= f + MOST_BETWEEN])
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(lists, pa.list_(pa.string())),
                                              pa.array(asked, pa.list_(pa.string()))], ["word", "n", "lists", "asked"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: all pairs of words one edit apart, each pair both ways.

    ``words`` has distinct words of :func:`word_counts`. An edit inserts, deletes or replaces one letter.
    """
    ship_package(words.sparkSession)
    listed = words.mapInArrow(_lister(frequent_pairs(words)), "word string, n long, lists array<string>, asked array<string>")
    index = listed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode("lists").alias("list"))
    asked = listed.select("word", "n", F.explode("asked").alias("list"))
    hashed = lambda df: df.withColumn("list", F.xxhash64("list"))
    near = (F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1)
    return hashed(asked).join(hashed(index), "list").where(near).select("word", "n", "other", "other_n").repartition("word").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows of ``(word, form)``, by doubling the steps until all end."""
    current = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = current.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                           F.col("further").isNotNull().alias("moved")).checkpoint()
        current = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return current


def spelling_forms(docs: DataFrame, text_col: str = "text", least_count: int = LEAST_COUNT,
                   form_ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that occurs ``least_count`` times or more.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them, at a
    tie the first by code point, if it is at least ``form_ratio`` times as frequent as the
    word; otherwise it and ``form_n`` are null. ``root`` is where following forms ends, the
    word itself if it has none. Repeated rows count as often as they occur; other columns
    are ignored; without texts there are no rows.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, text_col).where(F.col("n") >= least_count).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.less") >= form_ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
