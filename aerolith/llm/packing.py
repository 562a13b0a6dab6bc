"""Packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut; everything else is a bin-packing
problem over a histogram of lengths, which has one entry for each possible
length however many documents there are.  The driver solves it on that
histogram alone: the configuration linear program (how often to use each way of
filling a sequence) by multiplicative weights, where a knapsack dynamic program
finds the filling that is worth most at the current weights.  The solution is
rounded down to whole sequences, and what is left over goes best-fit into the
gaps.  Each piece then finds its place by its rank among the pieces of its
length, so no task ever gathers them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import stored
from aerolith.llm.tokens import SPECIAL, Encoder, default_vocabulary

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

#: Fillings tried by the linear program, and how fast covered lengths lose weight.
ROUNDS = 400
RATE = 0.1

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def best_filling(worth: np.ndarray, capacity: int) -> Counter:
    """Lengths, with repeats, that fit into ``capacity`` and are worth most;
    ``worth[n]`` is the value of one piece of length n."""
    lengths = np.flatnonzero(worth > 0)
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fits = lengths[:np.searchsorted(lengths, room, side="right")]
        if len(fits):
            options = value[room - fits] + worth[fits]
            k = int(np.argmax(options))
            value[room], choice[room] = options[k], fits[k]
    filling: Counter = Counter()
    while choice[capacity]:
        filling[int(choice[capacity])] += 1
        capacity -= int(choice[capacity])
    return filling


def fractional_fillings(counts: np.ndarray, capacity: int) -> list[tuple[Counter, float]]:
    """How often to use each filling so that no length is used more often than
    it occurs, and nearly all are used."""
    there = counts > 0
    weight, used = np.where(there, 1.0, 0.0), np.zeros(len(counts))
    uses: Counter = Counter()
    for _ in range(ROUNDS if there.any() else 0):
        filling = best_filling(np.divide(weight, counts, out=np.zeros(len(counts)), where=there), capacity)
        sizes, times = np.array(list(filling)), np.array(list(filling.values()))
        step = float(np.min(counts[sizes] / times))
        uses[tuple(sorted(filling.items()))] += step
        share = step * times / counts[sizes]
        used[sizes] += share
        weight[sizes] *= np.exp(-RATE * share)
        weight /= weight.max()
    scale = max(1.0, used.max(initial=0.0))
    return [(Counter(dict(f)), n / scale) for f, n in uses.items()]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Fillings and how many sequences get each, which together hold exactly
    ``counts[n]`` pieces of each length n."""
    left = counts.astype(np.int64).copy()
    groups: list[tuple[Counter, int]] = []
    for filling, n in fractional_fillings(counts, capacity):
        whole = min([int(n), *(left[size] // times for size, times in filling.items())])
        if whole > 0:
            groups.append((filling, int(whole)))
            for size, times in filling.items():
                left[size] -= whole * times
    # Best fit for the rest, longest first; sequences filled alike move together.
    gaps: dict[int, list[tuple[Counter, int]]] = {}
    for filling, n in groups:
        gaps.setdefault(capacity - sum(s * t for s, t in filling.items()), []).append((filling, n))
    for size in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[size])
        while todo:
            gap = min((g for g in gaps if g >= size and gaps[g]), default=None)
            filling, n = gaps[gap].pop() if gap is not None else (Counter(), todo)
            gap = capacity if gap is None else gap
            times = min(gap // size, todo)
            full = min(n, todo // times)
            if filling and n > full:
                gaps[gap].append((filling, n - full))
            gaps.setdefault(gap - times * size, []).append((filling + Counter({size: times}), full))
            todo -= full * times
    return [g for same in gaps.values() for g in same]


class Places:
    """For each length, which ranks go to which sequence and offset."""

    def __init__(self, groups: list[tuple[Counter, int]]):
        rows, taken, sequence = [], Counter(), 0
        for filling, n in groups:
            offset = 0
            for size, times in sorted(filling.items(), reverse=True):
                rows.append((size, taken[size], times, sequence, offset))
                taken[size] += n * times
                offset += size * times
            sequence += n
        rows.sort()
        self.size, self.rank, self.times, self.sequence, self.offset = np.array(
            rows or np.zeros((0, 5)), np.int64).reshape(-1, 5).T
        self.key = self._key(self.size, self.rank)

    @staticmethod
    def _key(size: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (size << 48) + rank

    def find(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, self._key(size, rank), side="right") - 1
        copy, slot = np.divmod(rank - self.rank[at], self.times[at])
        return self.sequence[at] + copy, self.offset[at] + slot * size


def _cut(vocabulary: str, capacity: int, end: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = Encoder(vocabulary, SPECIAL), TaskContext.get().partitionId(), Counter()
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + last
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    size = stop - start
                    rows.append((doc, piece, start, size, zlib.crc32(ids[4 * start:4 * stop]), task, seen[size]))
                    seen[size] += 1
                    start = stop
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return run


def _place(places: Places):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = places.find(size, rank)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return run


def pack(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
         end: int = END_OF_DOCUMENT) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: a row
    for each piece of a document, with its place in a sequence.

    A document is its text's token ids and the id ``end``; a null text counts
    as empty and still has that one id.  Only documents of more than
    ``capacity`` tokens are cut, into pieces of that length after a first piece
    that may be shorter.  ``start`` counts the document's ids before the piece,
    ``ids_crc32`` is the CRC-32 of its ids as little-endian unsigned 32-bit
    numbers.  The pieces of a sequence follow each other from offset 0 without
    a gap.  Repeated rows are packed as often as they occur, null ids stay
    null, an empty table gives no sequence, and other columns play no part.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(texts.mapInArrow(_cut(vocabulary or default_vocabulary(), capacity, end), _PIECES), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stored(by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[size] = n
    places = Places(plan_sequences(counts, capacity))
    # There are as many rows as tasks times lengths: too many to hand to every task.
    ranked = pieces.join(by_task.hint("merge"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(_place(places), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                             "sequence_id long, offset long")
