"""Groups of equal texts, against a dictionary of texts."""

from __future__ import annotations

from collections import defaultdict

from aerolith.llm import exact_dedup

SCHEMA = "doc_id long, text string, bit int, word string"


def check(spark, rows) -> None:
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["doc_id", "bit", "word", "keep_id", "group_size", "kept"]
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    text = {row[2]: row[1] or "" for row in rows}
    found = found.collect()
    assert sorted(r.bit for r in found) == sorted(text)
    stay = defaultdict(int)
    for row in found:
        group = groups[text[row.bit]]
        largest = max((d for d in group if d is not None), default=None)
        assert (row.keep_id, row.group_size) == (largest, len(group))
        assert not row.kept or row.doc_id == largest
        stay[text[row.bit]] += row.kept
    assert set(stay.values()) <= {1} and len(stay) == len(groups)


def test_equal_texts_form_groups(spark):
    long = "x" * 1_000_000
    texts = ["a", "b", "a", "", None, long, long + "y", long + "z", long, "é", "ab", "A", "a ", "same start" * 50 + "1",
             "same start" * 50 + "2", "same start" * 50 + "1", *["copy"] * 500]
    rows = [(i * 3 % 1009, text, i, "w") for i, text in enumerate(texts)]
    # The same id again, with the same text and with another one, and no id at all.
    rows += [(rows[0][0], "a", 1000, None), (rows[0][0], "b", 1001, None), (None, "a", 1002, None), (None, "none", 1003, None),
             (None, "none", 1004, None)]
    check(spark, rows)


def test_empty_table(spark):
    check(spark, [])
