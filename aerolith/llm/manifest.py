"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of a group, in order, are the leaves of a tree whose inner nodes are the
digests of up to 16 consecutive nodes below them.  The groups' roots are the
leaves of one more tree, and its root stands for the whole dataset.  Whoever has
the root can check a single row with the row's proof and nothing else.

The trees are worked off by time-forward processing.  Every node has a label,
its tree and place, and what one node has to tell another waits in a priority
queue under the label of the receiver.  The queue is a table: Spark shuffles and
sorts the messages by label, spilling what doesn't fit, and a task takes them in
that order.  The first sweep hands child digests to parents, from the leaves to
the root.  The second one runs back and hands each node the part of the proofs
that lies above it.  A task works off three levels of a tree between two passes
through the queue and holds the digests of 4,096 nodes at most, so a group with a
third of all rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aerolith.functions.ordered import scan_in_order
from aerolith.llm.storage import stored

#: Nodes that share a parent, and levels that a task works off at once.
RUN = 16
LEVELS = 3

_CHUNK = RUN ** LEVELS
_NODE = "tree string, place long, digest string, size long"
_PROOF = "array<struct<before: string, after: string>>"
_MESSAGE = f"tree string, place long, proof {_PROOF}, roots array<string>"
#: Rows in a batch that a task returns; a proof takes some kilobytes.
_ROWS = 1000


def leaf(*fields: Column | str) -> Column:
    """A row's digest: SHA-256 in hex of its fields, each as ``-`` if it is null,
    else as its length in UTF-8 bytes, a colon and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and proof lead to."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _height(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    return 0 if size <= 1 else 1 + _height(-(-size // RUN))


def _grow(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes and up to ``LEVELS`` levels above them, in a tree that has
    ``size`` nodes at their level."""
    levels = [nodes]
    for _ in range(min(LEVELS, _height(size))):
        levels.append([sha256("".join(run).encode()).hexdigest() for run in batched(levels[-1], RUN)])
    return levels


def _by_receiver(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[tuple]]]:
    """Messages for one receiver after another; its tree and place come first in each."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    return groupby(rows, itemgetter(0, 1))


def _tell_parents(schema: T.StructType):
    """The highest node that a task reaches from the nodes below it."""
    def tell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tops() -> Iterator[tuple]:
            for (tree, place), messages in _by_receiver(batches):
                _, _, _, nodes, sizes = zip(*messages)
                yield tree, place, _grow(list(nodes), sizes[0])[-1][0], -(-sizes[0] // _CHUNK)

        yield from _as_batches(tops(), schema)

    return tell


def _as_batches(rows: Iterable[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    for some in batched(rows, _ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)


def _tell_children(schema: T.StructType):
    """Each child's own columns with its proof and the roots above it."""
    def tell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def children() -> Iterator[tuple]:
            for _, messages in _by_receiver(batches):
                # The parent's message has place -1 and so comes before the children's.
                *_, above, roots = next(messages)
                _, _, places, nodes, sizes, rows, _, _ = zip(*messages)
                levels = _grow(list(nodes), sizes[0])[:-1]
                for i, row in enumerate(rows):
                    proof = []
                    for level in levels:
                        first = i - i % RUN
                        proof.append({"before": "".join(level[first:i]), "after": "".join(level[i + 1:first + RUN])})
                        i //= RUN
                    yield *row.values(), proof + above, roots

        yield from _as_batches(children(), schema)

    return tell


def _queue(messages: DataFrame) -> DataFrame:
    return messages.repartition("tree", "receiver").sortWithinPartitions("tree", "receiver", "place")


def _sweep_up(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The tables of nodes that meet in the queue, from the leaves up, and the root of each tree."""
    tiers, schema = [], T.StructType.fromDDL(_NODE)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    for _ in range(-(-_height(largest) // LEVELS)):
        tiers.append(nodes)
        queue = _queue(nodes.select("tree", F.expr(f"place div {_CHUNK}").alias("receiver"), "place", "digest", "size"))
        nodes = stored(queue.mapInArrow(_tell_parents(schema), schema), "manifest-nodes")
    return tiers, nodes


def _sweep_down(tier: DataFrame, parents: DataFrame, row: Column, schema: T.StructType) -> DataFrame:
    """The columns in ``row`` for each node of a tier, with its proof and the roots above."""
    nodes = tier.select("tree", F.expr(f"place div {_CHUNK}").alias("receiver"), "place", "digest", "size", row.alias("row"))
    messages = parents.select("tree", F.col("place").alias("receiver"), F.lit(-1).cast("long").alias("place"), "proof", "roots")
    return _queue(nodes.unionByName(messages, allowMissingColumns=True)).mapInArrow(_tell_children(schema), schema)


def prove(leaves: DataFrame, group: str = "source", order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns of ``leaves`` and ``subroot, root, proof``.

    ``leaves`` has each row's digest in the column ``leaf``.  ``subroot`` is the
    root of the row's group, whose leaves are ordered by ``order`` (nulls first),
    and ``root`` that of the dataset, whose leaves are the groups' roots: null
    first, then by the UTF-8 bytes of the group.  Every 16 consecutive nodes
    become one, the last ones also if they are fewer, until one is left; a group
    of one row has the leaf itself for a root.  ``proof`` lists, from the leaf
    up, the digests before and after the row's own node.

    Rows that agree in ``order`` are ordered by their digest, and equal rows are
    leaves of their own.  An empty table gives an empty table.  Columns with one
    of the names that are added here are replaced, all others are passed on.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    names = leaves.columns
    # The name of a tree sorts as its group does, and isn't null.
    rows = stored(leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.struct(*[F.col(c).alias(f"{i}") for i, c in enumerate(names)]).alias("row"), F.col("leaf").alias("digest"),
        *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)]), "manifest-leaves")
    by = [f"order_{i}" for i in range(len(order))]
    nodes = stored(scan_in_order(rows, "tree", [*by, "digest"], position="place", key_rows="size").drop(*by), "manifest-places")
    tiers, subroots = _sweep_up(nodes)

    groups = scan_in_order(subroots.select("tree", "digest", F.lit(0).alias("all")), "all", ["tree"],
                           position="place", key_rows="size")
    groups = stored(groups.select(F.lit("").alias("tree"), "place", "digest", "size", F.col("tree").alias("group")), "manifest-groups")
    group_tiers, root = _sweep_up(groups)

    message = T.StructType.fromDDL(_MESSAGE)
    nothing = F.array().cast(_PROOF)
    told = root.select("tree", "place", nothing.alias("proof"), F.array("digest").alias("roots"))
    down = F.struct("tree", "place")
    for tier in group_tiers[:0:-1]:
        told = stored(_sweep_down(tier, told, down, message), "manifest-proofs")
    group_message = T.StructType([T.StructField("tree", T.StringType()), T.StructField("digest", T.StringType()), *message[2:]])
    told = _sweep_down(groups, told, F.struct("group", "digest"), group_message)
    told = stored(told.select("tree", F.lit(0).cast("long").alias("place"), "proof",
                              F.concat(F.array("digest"), "roots").alias("roots")), "manifest-proofs")
    for tier in tiers[:0:-1]:
        told = stored(_sweep_down(tier, told, down, message), "manifest-proofs")
    fields = [T.StructField(f"{i}", leaves.schema[i].dataType) for i in range(len(names))]
    proven = _sweep_down(nodes, told, F.col("row"), T.StructType([*fields, *message[2:]]))
    return proven.select(*[F.col(f"{i}").alias(c) for i, c in enumerate(names)],
                         F.get("roots", F.lit(0)).alias("subroot"), F.get("roots", F.lit(1)).alias("root"), "proof")
