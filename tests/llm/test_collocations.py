"""Phrases of documents, against counts in a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from aerolith.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n int, words string"


def expected(rows, min_count: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    found = []
    for (lang, *words), a in candidates.items():
        held = any(other[0] == lang and len(other) > len(words) + 1 and 100 * n >= 80 * a
                   and any(list(other[i:i + len(words)]) == words for i in range(1, len(other)))
                   for other, n in candidates.items())
        if not held:
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    result = []
    for lang in totals:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(f for f in found if f[0] == lang)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows() -> list[tuple]:
    chosen = random.Random(5)
    words = ["a", "B", "b", "ü", "Ü", "c\x01", "c", "d", "\U0001f600", "long" * 30]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", "\x85", " "]
    texts = ["".join(chosen.choice(words[:chosen.randint(2, 10)]) + chosen.choice(gaps) for _ in range(n))
             for n in [*range(40), 3000]]
    return [(i, text, chosen.choice(["en", "en", None, "", "und", "é"]), i, "x") for i, text in enumerate(texts)]


def test_equals_counts_in_a_dictionary(spark):
    rows = made_up_rows()
    rows += rows[:5] + [(None, None, "en", None, None), (1, " .. ", None, 1, "x"), (2, "of the same kind " * 40, "en", 1, "x")]
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count=5, top=30)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    result = sorted(map(tuple, found.collect()))
    assert len(result) > 40 and result == expected(rows, 5, 30)


@pytest.mark.parametrize("words", [1, 3, 4])
def test_counts_do_not_depend_on_where_texts_are_cut(monkeypatch, words):
    rows = [row for row in made_up_rows() if row[2]]
    batch = pa.RecordBatch.from_arrays([pa.array([row[2] for row in rows]), pa.array([row[1] for row in rows])], names=["lang", "text"])

    def counted() -> Counter:
        total = Counter()
        for part in collocations._count(words, None)([batch]):
            for row in part.to_pylist():
                total[row["lang"], row["phrase"]] += row["n"]
        return total

    whole = counted()
    monkeypatch.setattr(collocations, "_BLOCK", 100)
    assert len(whole) > 9 and counted() == whole


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
