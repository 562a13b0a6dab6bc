"""Near-duplicate vectors by cosine, found with an inverted multi-index.

Each vector is cut into halves, and each half has its own codebook.  Pairs of
codes form a grid whose cells are far more than the codes, so cells stay small.
A vector lies in one cell and visits the cells nearest to it, in the order of
the summed distances of both halves, until they hold ``RECALL`` of all vectors
at the similarity looked for; how many cells that takes is measured on a sample.
What meets in a cell is compared exactly, in double precision.  Vectors with
different numbers of components have nothing in common, so each width has a grid
of its own; a width with few vectors is one cell.

Equal vectors are one row first.  A cell with many vectors is split, and its
visitors see every part.  Pairs are never listed: a task returns the links that
join its vectors and the number of links of each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import stored
from aerolith.llm.trees import Trees
from aerolith.operators.graph import connected_components

SIMILARITY = 0.95
RECALL = 0.99
#: Vectors that the codebooks are fitted to, whatever the size of the table.
SAMPLE_ROWS = 8192
#: Aimed number of vectors in a cell, and the number beyond which it is split.
CELL_ROWS = 32
PART_ROWS = 4096

#: Codes in a codebook, at most.
MOST_CODES = 1024

_BLOCK = 2048


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for large components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T, 0)


def _codebook(x: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``codes`` clusters by Lloyd's method."""
    centres = x[rng.choice(len(x), codes, replace=False)]
    for _ in range(12):
        nearest = _distances(x, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=codes)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


class Grid:
    """Two codebooks, and how many of the nearest cells a vector visits."""

    def __init__(self, sample: np.ndarray, rows: int, similarity: float, recall: float):
        rng = np.random.default_rng(7)
        self.half = sample.shape[1] // 2
        self.codes = int(np.clip(round((rows / CELL_ROWS) ** 0.5), 1, min(len(sample), MOST_CODES)))
        self.books = [_codebook(part, self.codes, rng) for part in self._halves(sample)]
        self.visits = self.codes**2
        # Neighbours at exactly the similarity looked for are the hardest to find.
        away = rng.normal(size=sample.shape)
        away = _unit(away - (away * sample).sum(1)[:, None] * sample) if sample.shape[1] > 1 else 0 * away
        others = similarity * sample + (1 - similarity**2) ** 0.5 * away
        sums = [_distances(part, book) for part, book in zip(self._halves(sample), self.books)]
        own = [d.argmin(axis=1) for d in (_distances(p, b) for p, b in zip(self._halves(others), self.books))]
        at = np.arange(len(sample))
        reach = sums[0][at, own[0]] + sums[1][at, own[1]]
        nearer = [int((a[:, None] + b <= r).sum()) for a, b, r in zip(*sums, reach)]
        self.visits = int(min(self.codes**2, np.ceil(np.quantile(nearer, recall))))
        # The k-th nearest cell has codes whose ranks in their halves multiply to k at most.
        ranks = np.arange(1, self.codes + 1)
        self.first, self.second = np.nonzero(ranks[:, None] * ranks <= self.visits)

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.half], x[:, self.half:]

    def nearest_cells(self, x: np.ndarray) -> np.ndarray:
        """Each row's cells from the nearest on; the first is its own."""
        near = [_distances(part, book) for part, book in zip(self._halves(x), self.books)]
        order = [d.argsort(axis=1, kind="stable") for d in near]
        sums = (np.take_along_axis(near[0], order[0], 1)[:, self.first]
                + np.take_along_axis(near[1], order[1], 1)[:, self.second])
        best = sums.argsort(axis=1, kind="stable")[:, :self.visits]
        cells = order[0][:, self.first].astype(np.int64) * self.codes + order[1][:, self.second]
        return np.take_along_axis(cells, best, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one width as rows of length one."""
    return _unit(column.flatten().to_numpy().reshape(len(column), -1))


def _visit(grids: dict[int, tuple[int, Grid]]):
    """The cells that each vector visits, its own first.  Each width has cell numbers of its own."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("embedding").value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                same = batch.take(pa.array(np.flatnonzero(widths == width)))
                for at in range(0, len(same), _BLOCK):
                    rows = same.slice(at, _BLOCK)
                    if width in grids:
                        first, grid = grids[width]
                        cells = grid.nearest_cells(_matrix(rows.column("embedding"))) + first
                    else:
                        cells = np.full((len(rows), 1), -width)
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(cells), pa.list_(pa.int64()))],
                                                     names=[*rows.schema.names, "cells"])

    return run


def _grids(distinct: DataFrame, similarity: float, recall: float) -> dict[int, tuple[int, Grid]]:
    """A grid, and the number of its first cell, for each width with more vectors
    than a part of a cell holds."""
    width = F.size("embedding")
    widths = distinct.groupBy(width.alias("width")).count().where(F.col("count") > PART_ROWS).orderBy("width").collect()
    if not widths:
        return {}
    chance = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) / 1e6
    share = F.coalesce(*[F.when(width == row["width"], SAMPLE_ROWS / row["count"]) for row in widths])
    sample = distinct.where(chance < share).select("node", "embedding").toArrow().sort_by("node")["embedding"].combine_chunks()
    sizes, grids = sample.value_lengths().to_numpy(), {}
    for i, row in enumerate(widths):
        rows = _matrix(sample.take(pa.array(np.flatnonzero(sizes == row["width"]))))
        grids[row["width"]] = i * MOST_CODES**2, Grid(rows, row["count"], similarity, recall)
    return grids


def _compare(similarity: float):
    """Links within each part of a cell.  Its members come first, then its visitors."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])

    def result(a, b, links) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                           pa.array(links, pa.int64())], schema=schema)

    class Part:
        def __init__(self):
            self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            self.trees = None

        def close(self) -> None:
            self.ids, self.copies, self.x = (np.concatenate(c) for c in zip(*self.blocks))
            self.trees, self.links = Trees(len(self.ids)), np.zeros(len(self.ids), np.int64)

        def visit(self, ids: np.ndarray, copies: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
            if self.trees is None:
                self.close()
            near = (x @ self.x.T >= similarity) & (ids[:, None] < self.ids)
            row, member = np.nonzero(near)
            self.links += copies @ near
            first = near.argmax(axis=1)
            self.trees.join(first[row], member)
            some = near.any(axis=1)
            return result(ids[some], self.ids[first[some]], (near @ self.copies)[some])

        def end(self) -> pa.RecordBatch:
            if self.trees is None:
                return result([], [], [])
            roots, some = self.trees.roots(), self.links > 0
            return result(self.ids[some], self.ids[roots[some]], self.links[some])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, part = None, Part()
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "part", "visitor")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            ids, copies, vectors = batch.column("node").to_numpy(), batch.column("copies").to_numpy(), batch.column("embedding")
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                if key != tuple(keys[low, :2]):
                    yield part.end()
                    key, part = tuple(keys[low, :2]), Part()
                x = _matrix(vectors.slice(low, high - low))
                if not keys[low, 2]:
                    part.blocks.append((ids[low:high], copies[low:high], x))
                elif part.blocks:
                    for at in range(low, high, _BLOCK):
                        stop = min(at + _BLOCK, high)
                        yield part.visit(ids[at:stop], copies[at:stop], x[at - low:stop - low])
        yield part.end()

    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows at a cosine of ``similarity`` or more,
    ``component_id`` is the smallest vec_id reachable through such links, and
    ``kept`` tells whether the row is that one.  Vectors that are null, empty or
    zero, or hold a null, a NaN or an infinity, link with nothing; all others are
    compared with those of as many components.  Repeated rows count as rows of
    their own, a row without vec_id has no component.  Other columns play no part.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")),
                  "vectors")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = usable & F.col("vec_id").isNotNull()
    distinct = stored(rows.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    grids = _grids(distinct, similarity, recall)
    placed = stored(distinct.mapInArrow(_visit(grids), "embedding array<double>, node long, copies long, cells array<long>"),
                    "visits")
    members = placed.withColumn("cell", F.element_at("cells", 1)).drop("cells")
    large = members.groupBy("cell").count().where(F.col("count") > PART_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / PART_ROWS), F.lit(1)).cast("long")
    members = members.join(large, "cell", "left").withColumn("part", F.pmod(F.xxhash64("node"), parts))
    visitors = placed.withColumn("cell", F.explode("cells")).drop("cells").join(large, "cell", "left")
    visitors = visitors.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    columns = ["cell", "part", "node", "copies", "embedding"]
    met = members.select(*columns, F.lit(0).alias("visitor")).unionByName(visitors.select(*columns, F.lit(1).alias("visitor")))
    found = stored(met.repartition("cell", "part").sortWithinPartitions("cell", "part", "visitor")
                   .mapInArrow(_compare(similarity), "a long, b long, links long"), "links")

    groups = connected_components(found, "a", "b").withColumnRenamed("component", "component_id")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    linked = rows.where(usable).join(named, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
