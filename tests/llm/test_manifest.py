"""Proofs for the rows of a dataset, against a tree built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from aerolith.llm import manifest

SCHEMA = "doc_id long, source string, text string, tree string, row int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def build(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over the nodes, and the text of each node's proof."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at - at % 16:at - at % 16 + 16]
            del run[at % 16]
            proofs[i] += "".join(run)
            places[i] = at // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest("".join(map(field, row[:3])))))
    order = sorted(groups, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = {source: build([leaf for *_, leaf in sorted(groups[source])]) for source in order}
    root, upper = build([trees[source][0] for source in order])
    found = []
    for source, above in zip(order, upper):
        subroot, proofs = trees[source]
        for (known, doc, leaf), proof in zip(sorted(groups[source]), proofs):
            found.append((doc if known else None, leaf, subroot, root, digest(proof + above), root))
    return sorted(found, key=repr)


def proven(df) -> list[tuple]:
    result = manifest.prove(df.withColumn("leaf", manifest.leaf("doc_id", "source", "text")))
    assert result.columns == [*df.columns, "leaf", "subroot", "root", "proof"]
    rows = result.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256),
                         manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 4097, "é": 300, None: 2, "": 1, "y": 16, "z": 17}, {f"s{i}": 1 + i % 2 for i in range(40)},
])
def test_every_row_leads_to_the_root(spark, sizes):
    rows = [(i * 7, source, f"text {i}" * (i % 3), "x", None) for source, n in sizes.items() for i in range(n)]
    assert proven(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)) == expected(rows)


def test_nulls_repeated_rows_and_long_texts(spark):
    rows = [(None, None, None, None, 1), (None, "a", "", None, 2), (5, "a", "x", None, 3), (5, "a", "x", None, 4),
            (5, "a", "y", None, 5), (6, "a", "ü" * 1_000_000, "=", 6), (7, "a", None, "=", 7)]
    assert proven(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, "a", f"Text {i}", None, None) for i in range(50)], SCHEMA)
    changed = F.when(F.col("doc_id") == 3, F.lit("text 3")).otherwise(F.col("text"))
    leaves = rows.withColumns({"leaf": manifest.leaf("doc_id", "text"), "received": manifest.leaf("doc_id", changed)})
    wrong = manifest.prove(leaves).where(manifest.fold(F.col("received"), F.col("proof")) != F.col("root"))
    assert [row.doc_id for row in wrong.collect()] == [3]


def test_empty_table(spark):
    assert proven(spark.createDataFrame([], SCHEMA)) == []
