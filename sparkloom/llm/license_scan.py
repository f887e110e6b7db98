"""Licence notices in texts, by the Dice coefficient over word bigrams.

Texts and templates are normalised to words without case or punctuation. Where bigrams of a
template occur in a text, their places say where the notice would begin; the words there are
compared with the template by the Dice coefficient of the two bigram sets, twice the shared
ones over the sum of both sizes. Before that, a bound rules out most candidates: a window
with too few of its template's bigrams, wherever they stand in it, can't reach the coefficient.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm import wordblocks as wb
from sparkloom.llm.license_texts import NOTICES
from sparkloom.session import ship_package

LEAST_DICE = 0.8

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[wb.Words, np.ndarray]:
    """The words of a block without punctuation, and the hash of each with its successor."""
    found = wb.words(_PLAIN[data], offsets)
    h = found.hashes
    return found, wb.mix(h * np.uint64(3) + np.append(h[1:], np.uint64(0))) if len(h) else h


class Templates:
    """Bigram sets of the templates, and an index from each bigram to its places in them."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        grams = []
        for _, text in notices:
            data = np.frombuffer(text.encode(), np.uint8)
            grams.append(_bigrams(data, np.array([0, len(data)]))[1][:-1])
        self.sets = [np.unique(g) for g in grams]
        self.words = np.array([len(g) + 1 for g in grams])
        value = np.concatenate(grams)
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(value, kind="stable")
        self.value, self.owner, self.place = value[order], owner[order], place[order]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(value >> np.uint64(48)).astype(np.int64)] = True


def dice(a: np.ndarray, b: np.ndarray) -> float:
    """The Dice coefficient of two sets, each a sorted array of distinct values."""
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / max(1, len(a) + len(b))


def _find(found: wb.Words, grams: np.ndarray, templates: Templates, least: float) -> Iterator[tuple]:
    """``(document, template, first word, words, coefficient)`` of the notices in a block."""
    hits = np.flatnonzero(templates.maybe[(grams >> np.uint64(48)).astype(np.int64)])
    lo, hi = (np.searchsorted(templates.value, grams[hits], side) for side in ("left", "right"))
    n = hi - lo
    entry = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) if len(n) else lo
    at = np.repeat(hits, n)
    doc = np.searchsorted(found.first, at, "right") - 1
    begin = np.maximum(at - templates.place[entry], found.first[doc])
    doc, owner, start = np.unique(np.stack([doc, templates.owner[entry], begin]), axis=1)
    end = np.minimum(start + templates.words[owner], found.first[doc + 1])
    whole = np.array([len(x) for x in templates.sets])[owner]
    # Places of each template's bigrams, one template behind the other.
    places = np.unique(templates.owner[entry] * (len(grams) + 1) + at)
    shift = owner * (len(grams) + 1)
    most = np.minimum(np.searchsorted(places, shift + end - 1) - np.searchsorted(places, shift + start), whole)
    able = 2 * most >= least * (most + whole)
    taken: dict[int, list[tuple]] = {}
    for d, t, start, end, whole in zip(*(x[able].tolist() for x in (doc, owner, start, end, whole))):
        value = dice(np.unique(grams[start: end - 1]), templates.sets[t])
        if value >= least:
            taken.setdefault(d, []).append((value, whole, -start, t, end))
    for d, options in taken.items():
        kept: list[tuple[int, int]] = []
        for value, _, start, t, end in sorted(options, key=lambda o: (-o[0] * o[1], -o[2], o[3])):
            if all(end <= a or -start >= b for a, b in kept):
                kept.append((-start, end))
                yield d, t, -start, end, value


def _scanner(shared, least: float):
    names = ["id", "license", "dice", "first_word", "n_words", "passage"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = shared.value
        for batch in batches:
            rows, picked = [], []
            for lo, _, data, offsets in wb.blocks(batch["text"]):
                found, grams = _bigrams(data, offsets)
                for d, t, start, end, value in _find(found, grams, templates, least):
                    picked.append(lo + d)
                    passage = data[found.starts[start]: found.ends[end - 1]].tobytes().decode("utf-8", "replace")
                    rows.append((templates.names[t], value, start - int(found.first[d]), end - start, passage))
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(picked, pa.int64())),
                                              *[pa.array(c, k) for c, k in zip(columns, kinds)]], names)
    return run


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: Sequence[tuple[str, str]] = NOTICES, least_dice: float = LEAST_DICE) -> DataFrame:
    """``doc_id, license, dice, first_word, n_words, passage`` for each notice found in a text.

    A text may hold several notices, which don't overlap; where wordings compete, the one
    that explains more words wins. Words are counted without punctuation. Texts without a
    notice, null and empty ones give no row, and repeated rows give theirs again.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Templates(notices))
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_scanner(shared, least_dice), f"id {kind}, license string, dice double, first_word long, "
                                                      "n_words long, passage string").withColumnRenamed("id", id_col))
