"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

A document's fingerprint has a bit for every bit position that is set in more
than half of its word shingles' hashes.  Documents with equal fingerprints
become one row first, so thousands of copies cost no more than one.

Fingerprints within ``max_bits`` differing bits agree in at least one of
``max_bits + 1`` blocks of bits (or in two of one more, and so on).  They are
dealt out by the value of those blocks, each group small enough for one task.
Within a group they are sorted by their rank in Gray order, which puts similar
bit patterns side by side, and neighbours are merged into nodes: a node keeps
the bits that all its members share.  Two nodes are compared on the bits that
both have fixed; when those alone differ too often, all pairs below them are
dropped at once.  What is left is joined to local trees, never listed as pairs,
and the trees are merged into groups by the connected components over all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import stored
from aerolith.llm.trees import Trees
from aerolith.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4

#: Fingerprints of one group that a task compares at once; larger groups are split.
GROUP_ROWS = 4096
#: Aimed size of a group, from which the number of blocks follows.
EXPECTED_ROWS = 512

_FAN = 8
_CHUNK = 1 << 20
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number; 0 without words.

    Words are what ASCII white space separates, with A-Z in lower case; a text
    of fewer words than a shingle has is one shingle.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, _CHUNK >> 4):
        part = words[i:i + (_CHUNK >> 4) + shingle_words - 1]
        if len(part) >= shingle_words:
            shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        else:
            shingles = iter([b" ".join(part)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp``: the SimHash of each text; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            fps = [simhash(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_groups(group: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the position of the one that stands for its linked set.

    ``group`` is sorted; only codes of the same group are compared.  ``codes``
    are unsigned 64-bit numbers in Gray order within each group.
    """
    trees = Trees(len(codes))
    # Levels of the index, from single codes up to one node for each group:
    # shared bits, their values, group, and where each node's children begin.
    levels = [(np.full(len(codes), ~np.uint64(0)), codes, group, np.arange(len(codes) + 1))]
    while True:
        mask, value, of, _ = levels[-1]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        place = np.arange(len(of)) - np.repeat(first, np.diff(np.append(first, len(of))))
        if not place.any():
            break
        start = np.flatnonzero(place % _FAN == 0)
        size = np.diff(np.append(start, len(of)))
        agree = mask & ~(value ^ np.repeat(value[start], size))
        shared = np.bitwise_and.reduceat(agree, start)
        levels.append((shared, value[start] & shared, of[start], np.append(start, len(of))))
    # Pairs of nodes still to compare, from the top down; deepest first bounds their number.
    roots = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            trees.join(a, b)
            continue
        if len(a) > _CHUNK // _FAN**2:
            half = len(a) // 2
            todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        begin = levels[level][3]
        wide, high = np.diff(begin)[a], np.diff(begin)[b]
        pair = np.repeat(np.arange(len(a)), wide * high)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        left, right = begin[a][pair] + k // high[pair], begin[b][pair] + k % high[pair]
        mask, value, _, _ = levels[level - 1]
        near = np.bitwise_count((value[left] ^ value[right]) & mask[left] & mask[right]) <= max_bits
        near &= (left < right) if level == 1 else (left <= right)
        todo.append((level - 1, left[near], right[near]))
    return trees.roots()


def _link(max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in _with_end(batches):
            if batch is not None:
                held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
                if sum(x.shape[1] for x in held) < _CHUNK // 4:
                    continue
            if not held:
                continue
            rows = np.concatenate(held, axis=1)
            keys = rows[:-2]
            cut = rows.shape[1]
            if batch is not None:
                changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
                cut = changes[-1] + 1 if len(changes) else 0
            held = [rows[:, cut:]] if cut < rows.shape[1] else []
            if cut:
                yield _linked(rows[:, :cut], max_bits)

    return run


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _linked(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links of whole groups; the last two rows are fingerprints and node ids."""
    group = np.cumsum(np.append(0, (rows[:-2, 1:] != rows[:-2, :-1]).any(axis=0)))
    codes = rows[-2].view(np.uint64)
    order = np.lexsort((gray_rank(codes), group))
    nodes = rows[-1][order]
    root = link_groups(group, codes[order], max_bits)
    linked = root != np.arange(len(root))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], names=["a", "b"])


def block_masks(distinct: int, max_bits: int) -> list[int]:
    """Bits on which a group must agree, one mask for each way to choose them.

    With ``max_bits + k`` blocks, fingerprints within ``max_bits`` bits agree on
    all of some k blocks; k grows until groups are small.
    """
    for exact in range(1, 64 - max_bits):
        blocks = max_bits + exact
        edges = [round(64 * i / blocks) for i in range(blocks + 1)]
        if distinct >> (64 * exact // blocks) <= EXPECTED_ROWS:
            break
    parts = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, exact)]


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that join all nodes whose fingerprints lie within
    ``max_bits`` bits, directly or through others.  ``nodes`` has node and fp,
    each fp once."""
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(nodes.count(), max_bits)]
    agreed = F.array(*[F.struct(F.lit(i).cast("long").alias("way"), F.col("fp").bitwiseAND(F.lit(m)).alias("value"))
                       for i, m in enumerate(masks)])
    dealt = nodes.select("node", "fp", F.explode(agreed).alias("k")).select("k.way", "k.value", "fp", "node")
    # A large group is cut into parts, and every two of its parts meet in one task.
    large = dealt.groupBy("way", "value").count().where(F.col("count") > GROUP_ROWS)
    parts = F.coalesce(F.ceil(2 * F.col("count") / GROUP_ROWS), F.lit(1)).cast("long")
    dealt = dealt.join(large, ["way", "value"], "left").withColumn("parts", parts)
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    dealt = dealt.select("way", "value", F.explode(meets).alias("m"), "fp", "node").select(
        "way", "value", "m.x", "m.y", "fp", "node")
    keys = ["way", "value", "x", "y"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_link(max_bits), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` has 16 lower-case hexadecimal digits.  ``component_id`` is
    the smallest doc_id reachable through links of at most ``max_bits`` bits,
    the document's own included.  Null, empty and blank texts have fingerprint
    zero and link like any other.  Repeated rows are returned as often as they
    occur; a null doc_id gets its group's id but never names a group.  Columns
    other than doc_id and text play no part.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes.where("node IS NOT NULL"), max_bits), "a", "b")
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
