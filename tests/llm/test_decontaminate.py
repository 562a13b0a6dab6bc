"""Leaks found against a brute-force comparison of every window with every item."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np

from aerolith.llm import decontaminate as dc


def brute_force(text, item, size=5):
    words, target = dc.plain_words(text), dc.plain_words(item)
    k = min(size, len(target))
    grams = lambda w: Counter(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    want, best = grams(target), 0.0
    for i in range(max(1, len(words) - len(target) + 1)):
        got = grams(words[i:i + len(target)])
        best = max(best, (got & want).total() / ((got | want).total() or 1))
    return best


def test_exact_edited_and_missing_items(spark):
    rng = random.Random(4)
    word = lambda: f"{rng.choice(['the', 'of', 'é'])}{rng.randrange(300)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([15, 30, 60])))) for i in range(30)] + [(90, "Two, words")]
    docs = []
    for d in range(120):
        body = [word() for _ in range(rng.randrange(5, 150))]
        if d % 3:
            part = items[rng.randrange(30)][1].split()
            for _ in range(d % 4):
                part[rng.randrange(len(part))] = word()
            at = rng.randrange(len(body))
            body[at:at] = [part[0].upper() + "!", *part[1:]]
        docs.append((d, " ".join(body)))
    docs += [(300 + i, " ".join(text.split()[:-2])) for i, text in items[:30]]
    docs += [(400, " ".join(text for _, text in items) * 3), (401, items[3][1].split()[0] * 5 + " " + items[3][1] * 2)]
    docs += [(200, "here are two WORDS."), (201, None), (202, ""), (None, items[0][1])]
    want = {(d, i): s for d, t in docs for i, x in items if t and (s := brute_force(t, x)) >= 0.8}
    odd = [(91, None), (92, ""), (0, items[0][1])]
    found = dc.find_leaks(spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int"),
                          spark.createDataFrame(items + odd, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()}
    assert len(want) >= 30 and (200, 90) in want and (None, 0) in want
    assert got == want and sum(d >= 300 for d, _ in want if d) > 40


def test_a_document_that_holds_a_whole_benchmark():
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(20_000)}" for _ in range(40)) for _ in range(1000)]
    items = dc.Items(list(enumerate(texts)), 5)
    ids = np.array([items.vocabulary[w] for w in dc.plain_words(" ".join(texts))])
    tracemalloc.start()
    found = items.leaks(ids, 0.8)
    assert tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()
    assert {k: v[1] for k, v in found.items()} == {i: 40 * i for i in range(1000)}


def test_items_in_several_blocks_and_empty_tables(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"a{i} b{i} c{i} d{i} e{i} f{i}") for i in range(9)], "item_id long, text string")
    docs = items.selectExpr("item_id + 100 as doc_id", "concat('x y ', text, ' z') as text")
    monkeypatch.setattr(dc, "BLOCK_BYTES", 50)
    assert {(r[0], r[1], r[3]) for r in dc.find_leaks(docs, items).collect()} == {(i + 100, i, 2) for i in range(9)}
    assert dc.find_leaks(docs, items.limit(0)).count() == 0 and dc.find_leaks(docs.limit(0), items).count() == 0
