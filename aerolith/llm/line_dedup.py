"""Removal of passages that repeat an earlier passage, within or across documents.

A stretch is ``min_words`` consecutive words.  Whatever repeats for that long
consists of repeated stretches, so every word goes that lies in a stretch which
has an equal one before it, in order of document and place.

Stretches are as many as words.  Winnowing finds those worth comparing: a
stretch's mark is the smallest hash among its groups of a few words.  Equal
stretches have equal marks, and neighbours mostly share theirs, so marks are few,
and most documents drop out because none of their marks occurs twice.  The
stretches that are left meet by mark, and are compared by hash.

A passage held by a third of all documents would bring them all to one task.
Stretches with a very common mark are therefore compared within each batch
first, which leaves one for each batch, and then meet by their own hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.llm.storage import stored

MIN_WORDS = 50
#: Occurrences of a mark beyond which its stretches don't all meet in one task.
COMMON = 100

_BASE = 0x9E3779B97F4A7C15
_PIECES = re.compile(rb"\A\s*\S*\s*|\S+\s*")
_WHITE = re.compile(rb"\s")
#: A number for each byte; white space has none.
_BYTES = np.array([0 if _WHITE.match(bytes([b])) else xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
#: Bytes of text that are hashed at once.
_BLOCK = 1 << 18


def pieces(text: bytes) -> list[bytes]:
    """The text's words, each with the white space after it; the pieces joined
    give the text again."""
    return _PIECES.findall(text)


def _run_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of each run of values in order: a polynomial in an odd base, whose
    results for all runs follow from one running sum."""
    def powers(base: int, n: int) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))

    up, down = powers(_BASE, len(values)), powers(pow(_BASE, -1, 1 << 64), len(values))
    sums = np.append(np.uint64(0), np.cumsum(values * up[:-1]))
    hashes = (sums[stop] - sums[start]) * down[start]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(29)


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of each word."""
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(text):
        white = _WHITE.search(text, at + _BLOCK)
        end = white.start() if white else len(text)
        values = _BYTES[np.frombuffer(text, np.uint8, end - at, at)]
        edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
        starts.append(edges[::2] + at)
        hashes.append(_run_hashes(values, edges[::2], edges[1::2]))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _stretches(texts: list[bytes], min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, first word, mark and hash of every stretch, for a few texts at a time."""
    few = max(1, min_words // 5)
    size = np.cumsum([len(t) + 1 for t in texts])
    cuts = np.flatnonzero(np.diff(size // _BLOCK, append=-1)) + 1
    for low, high in zip([0, *cuts], cuts):
        starts, words = _words(b"\n".join(texts[low:high]))
        if len(words) < min_words:
            continue
        begin = np.searchsorted(starts, size[low:high] - (size[low - 1] if low else 0))
        text = np.repeat(np.arange(high - low), np.diff(begin, prepend=0))
        at = np.arange(len(words) - few + 1)
        marks = _least(_run_hashes(words, at, at + few), min_words - few + 1)
        at = np.flatnonzero(text[:len(marks)] == text[min_words - 1:])
        first = at - np.append(0, begin)[text[at]]
        yield text[at] + low, first, marks[at].view(np.int64), _run_hashes(words, at, at + min_words).view(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; the first row does."""
    return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[:len(columns[0])])


def _repeated(hashes: np.ndarray, document: np.ndarray, first: np.ndarray, min_words: int) -> np.ndarray:
    """Whether each stretch has an equal one before it that it doesn't overlap.
    Equal stretches are in order of document and place."""
    order = np.argsort(hashes, kind="stable")
    begin = _changes(hashes[order])
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(order[begin], np.diff(np.append(begin, len(order))))
    return (document != document[earliest]) | (first >= first[earliest] + min_words)


def _mark(min_words: int):
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, _, marks, _ in _stretches(batch.column(2).cast(pa.binary()).to_pylist(), min_words):
                begin = _changes(text, marks)
                # A mark that holds on for longer than a stretch occurs again.
                times = np.diff(np.append(begin, len(text))) // min_words + 1
                rows = np.repeat(begin, times)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(text[rows])) for c in (0, 1)), pa.array(marks[rows])],
                    names=["doc", "body", "mark"])

    return mark


def _meet(min_words: int):
    """Stretches with a shared mark, by the key under which they meet.  Without
    a key they are known to be repeats."""
    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, bodies = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            # Documents in order, rows that agree in id and text once.
            places = {(doc is not None, doc or 0, body): i for i, (doc, body) in enumerate(zip(docs, bodies))}
            rows = pa.array([places[p] for p in sorted(places)], pa.int64())
            batch = batch.take(rows)
            shared, common = (batch.column(c).to_pylist() for c in (3, 4))
            often = []

            def result(key, text, first, hashes, begin) -> pa.RecordBatch:
                runs = pa.ListArray.from_arrays(pa.array(np.append(begin, len(hashes)), pa.int32()), pa.array(hashes))
                columns = [batch.column(c).take(pa.array(text[begin])) for c in (0, 1)]
                return pa.RecordBatch.from_arrays([key, *columns, pa.array(first[begin], pa.int32()), runs],
                                                  names=["key", "doc", "body", "first", "stretches"])

            for text, first, marks, hashes in _stretches(batch.column(2).cast(pa.binary()).to_pylist(), min_words):
                kind = np.zeros(len(text), np.int8)
                begin = _changes(text)
                for low, high in zip(begin, np.append(begin[1:], len(text))):
                    kind[low:high] = np.isin(marks[low:high], shared[text[low]])
                    if common[text[low]]:
                        kind[low:high] += np.isin(marks[low:high], common[text[low]])
                often.append([c[kind == 2] for c in (text, first, hashes)])
                text, first, marks, hashes = (c[kind == 1] for c in (text, first, marks, hashes))
                if len(text):
                    begin = _changes(text, marks, first - np.arange(len(first)))
                    yield result(pa.array(marks[begin]), text, first, hashes, begin)
            if sum(len(o[0]) for o in often):
                text, first, hashes = map(np.concatenate, zip(*often))
                known = _repeated(hashes, text, first, min_words)
                if known.any():
                    again = [c[known] for c in (text, first, hashes)]
                    begin = _changes(again[0], again[1] - np.arange(len(again[1])))
                    yield result(pa.nulls(len(begin), pa.int64()), *again, begin)
                text, first, hashes = (c[~known] for c in (text, first, hashes))
                yield result(pa.array(hashes), text, first, hashes, np.arange(len(text)))

    return meet


def _compare(min_words: int):
    """Repeats among stretches that come in order of key, document and place."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            keys = _changes(table["key"].to_numpy())
            cut = int(keys[-1]) if len(keys) else 0
            held = table.slice(cut)
            if cut:
                yield repeats(table.slice(0, cut))
        if held is not None and len(held):
            yield repeats(held)

    def repeats(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        lists = table["stretches"].combine_chunks()
        hashes, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(table)), sizes)
        first = table["first"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = table["doc"]
        document = np.zeros(len(table), np.int64)
        document[_changes(ids.is_null().to_numpy(), ids.fill_null(0).to_numpy(), table["body"].to_numpy())] = 1
        again = np.flatnonzero(_repeated(hashes, np.cumsum(document)[row], first, min_words))
        row, first = row[again], first[again]
        begin = _changes(row, first - np.arange(len(first)))
        last = np.append(begin[1:], len(row))[:len(begin)] - 1
        rows = pa.array(row[begin])
        return pa.RecordBatch.from_arrays(
            [ids.take(rows).combine_chunks(), table["body"].take(rows).combine_chunks(),
             pa.array(first[begin], pa.int32()), pa.array(first[last] + min_words, pa.int32())],
            names=["doc", "body", "start", "stop"])

    return compare


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc, body, start, stop``: the runs of words that repeat earlier ones.

    ``documents`` has doc_id and text.  ``body`` is a hash of the text, which
    keeps rows apart that share an id but not a text.
    """
    texts = documents.where(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("body"), "text")
    marks = stored(texts.mapInArrow(_mark(min_words), "doc long, body long, mark long"), "marks")
    # Both sides of a join are read from files or shuffled as they are: only then
    # can Spark split the rows of one very frequent mark.
    shared = stored(marks.groupBy("mark").count().where("count > 1"), "shared-marks")
    places = marks.join(shared, "mark").groupBy("doc", "body").agg(
        F.collect_set("mark").alias("shared"), F.collect_set(F.when(F.col("count") > COMMON, F.col("mark"))).alias("common"))
    same = F.col("t.doc").eqNullSafe(F.col("p.doc")) & (F.col("t.body") == F.col("p.body"))
    met = stored(
        texts.alias("t").join(stored(places, "places").alias("p"), same).select("t.doc", "t.body", "text", "shared", "common")
        .mapInArrow(_meet(min_words), "key long, doc long, body long, first int, stretches array<long>"),
        "stretches",
    )
    known = met.where("key IS NULL").select(
        "doc", "body", F.col("first").alias("start"), (F.col("first") + F.size("stretches") + min_words - 1).alias("stop"))
    open_ = met.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "doc", "body", "first")
    return known.unionByName(open_.mapInArrow(_compare(min_words), "doc long, body long, start int, stop int"))


def _rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        where, texts, removed = batch.schema.get_field_index("text"), batch.column("text"), [0] * len(batch)
        repeats = batch.column("repeats")
        if repeats.null_count < len(batch):
            out = texts.cast(pa.binary()).to_pylist()
            for i in np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False)):
                parts = pieces(out[i])
                gone = np.zeros(len(parts) + 1, np.int32)
                for run in repeats[i].as_py():
                    gone[run["start"]] += 1
                    gone[run["stop"]] -= 1
                gone = np.cumsum(gone) > 0
                removed[i] = sum(len(p.split()) for p, g in zip(parts, gone) if g)
                out[i] = b"".join(p for p, g in zip(parts, gone) if not g)
            texts = pa.array(out, pa.binary()).cast(pa.string())
        columns = list(batch.columns[:-1])
        columns[where] = texts
        yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int32())],
                                         names=[*batch.schema.names[:-1], "removed_words"])


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text, removed_words`` and the other columns of ``documents``.

    A passage of ``min_words`` words or more, wherever it begins and ends, stays
    where it occurs first (smallest doc_id, then first in the text) and goes
    everywhere else; shorter repeats stay.  Words are what ASCII white space
    separates, and the white space between them may differ.  A text may end up empty, but
    every row stays.  Rows that agree in doc_id and text count as one document
    and lose the same passages.  Null and empty texts are returned as they are,
    an id that is null sorts first, and an empty table gives an empty table.
    ``removed_words`` and ``repeats`` are reserved: such columns are replaced.
    """
    documents = documents.drop("removed_words", "repeats")
    found = repeated_runs(documents, min_words).groupBy("doc", "body").agg(
        F.collect_set(F.struct("start", "stop")).alias("repeats"))
    found = stored(found, "repeats")
    same = F.col("d.doc_id").cast("long").eqNullSafe(F.col("r.doc")) & (F.xxhash64("d.text") == F.col("r.body"))
    joined = documents.alias("d").join(found.alias("r"), same, "left").select("d.*", "r.repeats")
    return joined.mapInArrow(_rewrite, T.StructType([*documents.schema, T.StructField("removed_words", T.IntegerType())]))
