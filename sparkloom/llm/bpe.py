"""Byte-pair encoding and decoding with batched NumPy merge rounds.

Works from a tokenizer file in the JSON format of the ``tokenizers`` library, for BPE models
whose text is composed (NFC), lower-cased, split by a pattern and mapped byte by byte to
printable characters, with a suffix on the last symbol of each word.

Each task collects the words that it hasn't met before and merges them together: their
symbols lie in one flat array, the ranks of all neighbouring pairs are found by binary
search over the sorted pair keys, and every round merges the leftmost lowest-ranked pair of
each word. Results match the library's merge order exactly.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.session import ship_package

#: Words of more symbols than this are merged one at a time, from a heap.
LONG_WORD = 128
#: Words that a worker remembers at most; beyond it forgets them all.
REMEMBERED = 500_000
BATCH_WORDS = 1 << 16

_NONE = np.iinfo(np.int64).max


def _printable_bytes() -> list[str]:
    """The character that stands for each byte: itself where printable in Latin-1, else from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in own)}
    return [chr(rest.get(b, b)) for b in range(256)]


@dataclass
class BpeModel:
    """A tokenizer's tables: symbol ids by byte, merges by sorted pair key, and all tokens."""

    inner: np.ndarray
    last: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    tokens: list[str]
    pattern: str
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> BpeModel:
        """Read a tokenizer file on the machine that calls this."""
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model = whole["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        kinds = [x["type"] for x in whole["normalizer"]["normalizers"]]
        split, by_byte = whole["pre_tokenizer"]["pretokenizers"]
        if kinds != ["NFC", "Replace", "Lowercase"] or by_byte["type"] != "ByteLevel" or whole["decoder"]:
            raise ValueError(f"{path}: unsupported normalizer, pre-tokenizer or decoder")
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in model["merges"]], np.int64)
        merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        order = np.argsort(pairs)
        special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        names = {i: t for t, i in (vocab | special).items()}
        letters = _printable_bytes()
        return cls(np.array([vocab[c] for c in letters]), np.array([vocab[c + suffix] for c in letters]), pairs[order],
                   order, merged[order], [names.get(i, "") for i in range(max(names) + 1)],
                   split["pattern"]["Regex"], special)


def _rank(model: BpeModel, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and result of merging each pair; no rank for pairs that don't merge."""
    keys = left << 32 | right
    at = np.minimum(np.searchsorted(model.pairs, keys), len(model.pairs) - 1)
    return np.where(model.pairs[at] == keys, model.ranks[at], _NONE), model.merged[at]


def _merge_long(model: BpeModel, symbols: list[int]) -> list[int]:
    """Merge one long word in time n log n."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    table = dict(zip(model.pairs.tolist(), zip(model.ranks.tolist(), model.merged.tolist())))
    heap = [(*table[key], i, key) for i in range(n - 1) if (key := symbols[i] << 32 | symbols[i + 1]) in table]
    heap = [(rank, i, new, key) for rank, new, i, key in heap]
    heapq.heapify(heap)
    while heap:
        _, i, new, key = heapq.heappop(heap)
        j = after[i]
        if symbols[i] < 0 or j < 0 or symbols[i] << 32 | symbols[j] != key:
            continue
        symbols[i], symbols[j] = new, -1
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for p, q in ((before[i], i), (i, after[i])):
            if p >= 0 and q >= 0 and (key := symbols[p] << 32 | symbols[q]) in table:
                heapq.heappush(heap, (table[key][0], p, table[key][1], key))
    return [s for s in symbols if s >= 0]


def merge_words(model: BpeModel, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and each word's bounds in it. Words aren't empty."""
    size = np.array([len(w) for w in words], np.int64)
    bounds = np.concatenate([[0], np.cumsum(size)])
    data = np.frombuffer(b"".join(words), np.uint8)
    symbols = model.inner[data]
    symbols[bounds[1:] - 1] = model.last[data[bounds[1:] - 1]]
    owner = np.repeat(np.arange(len(words)), size)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    for w in np.flatnonzero(size > LONG_WORD).tolist():
        ids = np.array(_merge_long(model, symbols[bounds[w]: bounds[w + 1]].tolist()))
        done.append((np.full(len(ids), w), ids))
    short = size[owner] <= LONG_WORD
    symbols, owner = symbols[short], owner[short]
    rank, new = _rank(model, symbols, np.append(symbols[1:], 0))
    rank[np.append(owner[1:] != owner[:-1], True)[: len(rank)]] = _NONE
    while len(symbols):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
        gone = least == _NONE
        done.append((owner[gone], symbols[gone]))
        hits = np.flatnonzero((rank == least) & ~gone)
        hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])] if len(hits) else hits
        symbols[hits] = new[hits]
        gone[hits + 1] = True
        changed = np.zeros(len(symbols), bool)
        changed[hits] = True
        changed[hits[hits > 0] - 1] = True
        keep = ~gone
        symbols, owner, rank, new, changed = (x[keep] for x in (symbols, owner, rank, new, changed))
        at = np.flatnonzero(changed)
        right = np.minimum(at + 1, len(symbols) - 1)
        rank[at], new[at] = _rank(model, symbols[at], symbols[right])
        rank[at[(owner[right] != owner[at]) | (right == at)]] = _NONE
    of = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
    ids = np.concatenate([x for _, x in done]) if done else np.zeros(0, np.int64)
    order = np.argsort(of, kind="stable")
    return ids[order], np.searchsorted(of[order], np.arange(len(words) + 1))


class Encoder:
    """Encodes texts for one task; keeps the token ids of the pieces between white space that it has met."""

    def __init__(self, model: BpeModel):
        self.model = model
        self.words = regex.compile(model.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, model.special)) + ")") if model.special else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32)]
        self.sizes = [np.zeros(0, np.int64)]

    def _parts(self, piece: str) -> list[bytes | int]:
        """The words of a piece as bytes, and special tokens as their ids."""
        if self.special and "<" in piece:
            return [y for i, x in enumerate(self.special.split(piece)) for y in (
                [self.model.special[x]] if i % 2 else self._plain(x))]
        return self._plain(piece)

    def _plain(self, text: str) -> list[bytes]:
        if text.isascii():
            text = text.lower()
            return [text.encode()] if text.isalpha() else [w.encode() for w in self.words.findall(text)]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [w.encode("utf-8", "surrogatepass") for w in self.words.findall(text)]

    def _learn(self, pieces: list[str]) -> None:
        for lo in range(0, len(pieces), BATCH_WORDS):
            some = pieces[lo: lo + BATCH_WORDS]
            parts = [self._parts(p) for p in some]
            flat = [x for p in parts for x in p]
            ids, bounds = merge_words(self.model, [x if isinstance(x, bytes) else b"!" for x in flat])
            for i, x in enumerate(flat):
                if not isinstance(x, bytes):
                    ids[bounds[i]] = x
            edge = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            at = len(self.known)
            self.known.update(zip(some, range(at, at + len(some))))
            self.ids.append(ids.astype(np.int32))
            self.sizes.append(np.diff(bounds[edge]))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's bounds in it."""
        pieces = [_split(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn(list({p for x in pieces for p in x}.difference(self.known)))
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        count = np.array([len(x) for x in pieces], np.int64)
        number = np.fromiter((self.known[p] for x in pieces for p in x), np.int64, int(count.sum()))
        ends = np.cumsum(self.sizes[0])
        size = self.sizes[0][number]
        bounds = np.concatenate([[0], np.cumsum(size)])
        source = np.arange(bounds[-1]) + np.repeat(ends[number] - size - bounds[:-1], size)
        return self.ids[0][source], bounds[np.concatenate([[0], np.cumsum(count)])]


_CONTROL = regex.compile("[\x1c-\x1f]")
_BLANK = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _split(text: str) -> list[str]:
    """Pieces between Unicode white space; ``str.split`` alone would also split at U+001C to U+001F."""
    return [p for p in _BLANK.split(text) if p] if _CONTROL.search(text) else text.split()


def _batches(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, list]]:
    """Rows of a column in lists of about ``most`` characters or items, with the first row's number."""
    lo, size, held = 0, 0, []
    for row, x in enumerate(column.to_pylist()):
        held.append(x)
        size += len(x or ())
        if size >= most:
            yield lo, held
            lo, size, held = row + 1, 0, []
    if held:
        yield lo, held


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for lo, texts in _batches(batch["text"]):
                ids, bounds = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(lo, len(texts)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))], ["id", "ids"])
    return run


def _decode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.array(shared.value.tokens, object)
        for batch in batches:
            column = batch["ids"]
            names = tokens[column.flatten().to_numpy()].tolist()
            at = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).tolist()
            texts = [" ".join(names[lo:hi]) for lo, hi in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in batch.schema.names], pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])
    return run


def encode(docs: DataFrame, model: BpeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row: the token ids of the whole text. Null counts as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_encode(shared), f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")
            .withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, model: BpeModel, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, ids, decoded``: the tokens of ``ids`` joined by spaces, special ones included.

    That is how the library decodes a tokenizer without a decoder. Null counts as no ids.
    """
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), "ids")
            .mapInArrow(_decode(shared), f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col))
