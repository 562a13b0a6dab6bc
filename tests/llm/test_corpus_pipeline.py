"""What each stage of the corpus pipeline keeps; all documents are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    """An empty folder for the tables that stages read beside the documents."""
    return str(tmp_path)


def prose(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def kept(spark, name: str, texts: dict[int | None, str | None], folder: str) -> dict[int | None, str | None]:
    rows = [(i, text, "en", "s1", len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, DOCS)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.columns == docs.columns
    found = result.collect()
    assert all(r["n_chars"] == len(r["text"]) for r in found if r["text"] is not None)
    return {r["doc_id"]: r["text"] for r in found}


def test_rejected_documents_go(spark, folder):
    rng = random.Random(1)
    texts = {i: prose(rng, 60) + (" grumbleface nitwitted" if i % 4 == 0 else "") for i in range(400)} | {None: None}
    labels = [(i, 1, int(i % 4 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = kept(spark, "quality", texts, folder)
    unseen = range(300, 400)
    assert sum((i in found) == (i % 4 > 0) for i in unseen) >= 97
    assert all(found[i] == texts[i] for i in found)


def test_repeated_passages_and_near_copies_go(spark, folder):
    rng = random.Random(2)
    shared, long = prose(rng, 70), prose(rng, 900)
    texts = {1: f"a b {shared} c", 2: f"d {shared} e f", 3: prose(rng, 50), None: prose(rng, 20), 5: None}
    found = kept(spark, "line_dedup", texts, folder)
    assert found[2].split() == ["d", "e", "f"] and {i: found[i] for i in (1, 3, None, 5)} == {i: texts[i] for i in (1, 3, None, 5)}
    texts = {1: long, 2: long + " x", 3: long, 4: prose(rng, 900), None: long, 6: ""}
    assert set(kept(spark, "near_duplicates", texts, folder)) == {1, 4, None, 6}


def test_benchmark_leaks_go(spark, folder):
    rng = random.Random(3)
    item = prose(rng, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = {1: f"{prose(rng, 30)} {item} x", 2: " ".join(item.split()[:-2]), 3: prose(rng, 90), None: "a b", 5: None}
    assert set(kept(spark, "decontamination", texts, folder)) == {3, None, 5}


def test_all_stages(spark, folder):
    rng = random.Random(4)
    item, long = prose(rng, 40), prose(rng, 900)
    rows = [(i, prose(rng, 100), "en", "s1", 1) for i in range(20)] + [(20, f"x {item} y", "en", "s1", 1), (21, long, "en", "s1", 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == {*range(20), 21}
