"""Benchmark passages in documents, found by SimHash and checked exactly.

For each benchmark item, windows with as many words as the item has slide over
the documents; a document that is shorter than the item is one window.  A
window's SimHash comes from running sums over the bits of its shingles' hashes.
Fingerprints are compared in blocks: two that differ in ``RADIUS`` bits or fewer
differ in few bits in at least one block.  What is left is verified by weighted
shingle similarity, the shared count of shingles over the total count.

To reach the similarity, a window needs most of the item's shingles.  An index
from shingles to items therefore says which windows are worth a fingerprint for
which item, so a document costs little beyond the items that it holds.  The items
are handed to all tasks; when they are more than ``BLOCK_BYTES``, the documents
are read once for each block of items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.words import plain_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Differing bits up to which a window and an item are compared exactly.  At a
#: similarity of 0.8 about 10 of 64 bits differ, with a deviation of 3.
RADIUS = 20
#: Text of benchmark items that one pass over the documents carries.
BLOCK_BYTES = 32 << 20

_BLOCKS = 8
#: Windows whose fingerprints are made at once.
_WINDOWS = 4096
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _shingles(ids: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed 64-bit hash of every ``size`` consecutive word numbers."""
    hashes = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for k in range(size):
        hashes = (hashes + ids[k:len(ids) - size + 1 + k].astype(np.uint64) + np.uint64(1)) * np.uint64(_MIX[0])
        hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(_MIX[1])
    return hashes ^ hashes >> np.uint64(29)


def _sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of each bit over the hashes, from none of them to all."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))


def _pack(more_than_half: np.ndarray) -> np.ndarray:
    return np.packbits(more_than_half, axis=1, bitorder="little").view(np.uint64).ravel()


class Index:
    """Benchmark items whose shingles have equally many words, by their shingles."""

    def __init__(self, items: list[tuple[int, int, np.ndarray]]):
        self.names, self.lengths, self.shingles = (list(c) for c in zip(*items))
        self.sizes = np.array([len(s) for s in self.shingles])
        self.codes = np.array([_pack(2 * _sums(s)[-1:] > len(s))[0] for s in self.shingles])
        owner, shingle = np.repeat(np.arange(len(items)), self.sizes), np.concatenate(self.shingles)
        order = np.lexsort((owner, shingle))
        owner, shingle = owner[order], shingle[order]
        first = np.append(True, (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1]))
        self.owner, self.shingle = owner[first], shingle[first]

    def windows(self, hashes: np.ndarray, at: np.ndarray, similarity: float) -> Iterator[tuple[int, int, int, int]]:
        """Items, the shingles in a window, and the first and last start of windows
        that hold enough of the item's shingles.  ``at`` lists the document's
        shingles that may be an item's."""
        low, high = (np.searchsorted(self.shingle, hashes[at], side) for side in ("left", "right"))
        times = high - low
        item = self.owner[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
        size = np.minimum(self.sizes, len(hashes))
        need = np.maximum(1, np.ceil(similarity * (self.sizes + size) / (1 + similarity) - 1e-6).astype(np.int64))
        enough = np.bincount(item, minlength=len(size)) >= need
        kept = enough[item]
        item, place = item[kept], np.repeat(at, times)[kept]
        order = np.argsort(item, kind="stable")
        item, place = item[order], place[order]
        begin = np.flatnonzero(np.diff(item, prepend=-1))
        for k, places in zip(item[begin].tolist(), np.split(place, begin[1:])):
            # A window that holds so many places from one on lies between two bounds.
            starts = np.maximum(places[need[k] - 1:] - size[k] + 1, 0)
            stops = np.minimum(places[:len(starts)], len(hashes) - size[k])
            some = starts <= stops
            starts, stops = starts[some], stops[some]
            if len(starts):
                apart = np.append(True, starts[1:] > stops[:-1] + 1)
                for start, stop in zip(starts[apart].tolist(), stops[np.append(apart[1:], True)].tolist()):
                    yield k, int(size[k]), start, stop


class Items:
    """Benchmark items with their words and an index for each length of shingles."""

    def __init__(self, rows: list[tuple[int, str]], shingle_words: int):
        self.vocabulary: dict[bytes, int] = {}
        by_size = defaultdict(list)
        for item, text in rows:
            if words := plain_words(text):
                ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words])
                size = min(shingle_words, len(words))
                by_size[size].append((item, len(words), np.sort(_shingles(ids, size))))
        self.by_size = {size: Index(items) for size, items in by_size.items()}

    def leaks(self, ids: np.ndarray, similarity: float) -> dict[int, tuple[float, int, int]]:
        """Item ids with the similarity, first word and length of their best window."""
        found: dict[int, tuple[float, int, int]] = {}
        for size, index in self.by_size.items():
            at = np.flatnonzero(self._whole(ids, size))
            if not len(at):
                continue
            hashes = _shingles(ids, size)
            for k, n, start, stop in index.windows(hashes, at, similarity):
                for low in range(start, stop + 1, _WINDOWS):
                    high = min(low + _WINDOWS, stop + 1)
                    sums = _sums(hashes[low:high + n - 1])
                    codes = _pack(2 * (sums[n:] - sums[:-n]) > n)
                    for w in (low + np.flatnonzero(_near(codes, index.codes[k]))).tolist():
                        score = _similarity(np.sort(hashes[w:w + n]), index.shingles[k])
                        if score >= similarity and score > found.get(index.names[k], (0,))[0]:
                            found[index.names[k]] = (score, w, min(index.lengths[k], len(ids)))
        return found

    @staticmethod
    def _whole(ids: np.ndarray, size: int) -> np.ndarray:
        """Whether each shingle has only words that occur in items."""
        known = np.append(0, np.cumsum(ids > 0))
        return known[size:] - known[:-size] == size


def _near(codes: np.ndarray, code: np.uint64) -> np.ndarray:
    """Which fingerprints differ from ``code`` in ``RADIUS`` bits or fewer."""
    differing = codes ^ code
    blocks = np.bitwise_count(differing.view(np.uint8).reshape(-1, _BLOCKS))
    near = (blocks <= RADIUS // _BLOCKS).any(axis=1)
    near[near] = np.bitwise_count(differing[near]) <= RADIUS
    return near


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted similarity of two sorted lists of shingles of one length."""
    values, counts = np.unique(a, return_counts=True)
    others, times = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    shared = int(np.minimum(counts[i], times[j]).sum())
    return shared / (len(a) + len(b) - shared)


def _scan(items: Items, similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = items.vocabulary.get
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([get(w, 0) for w in plain_words(text.as_py())], np.int64)
                for item, (score, start, length) in items.leaks(ids, similarity).items():
                    rows.append((doc, item, score, start, length))
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS,
               similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: each benchmark item
    that a document holds, with its best-matching window of words.

    Words are compared in lower case and without ASCII punctuation.  Items and
    documents without words match nothing; a document with fewer words than an
    item is compared as a whole.  An item shorter than a shingle is one shingle.  Rows that
    repeat are reported as often as the document occurs, an item listed twice
    once; null ids are reported as null.  Other columns play no part.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = documents.select(F.col("doc_id").cast("long"), "text").where(F.col("text").isNotNull())
    schema = "doc_id long, item_id long, similarity double, first_word int, n_words int"
    found = None
    for block in range(blocks):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        part = texts.mapInArrow(_scan(Items(rows, shingle_words), similarity), schema)
        found = part if found is None else found.unionByName(part)
    return found
