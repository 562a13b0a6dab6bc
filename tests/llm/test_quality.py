"""Accuracy on documents that the classifier never saw, all made up for the test."""

from __future__ import annotations

import random

from aerolith.llm import quality

DOCS = "doc_id long, text string, lang string, source string, n_chars int, keep string"
LABELS = "doc_id long, quality int, toxic int"


def corpus(n):
    rng, docs, labels = random.Random(5), [], []
    for i in range(n):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 80))]
        kind = rng.choice(["good", "good", "good", "toxic", "junk"])
        if kind == "toxic":
            words[3] = rng.choice(["grumbleface", "nitwitted"])
        if kind == "junk":
            words = [w + "%%%" for w in words]
        text = " ".join(words)
        docs.append((i, text, "en", "farm" if kind == "junk" else f"s{i % 5}", len(text), None))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    return docs, labels


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = corpus(1500)
    odd = [(9001, None, None, None, None, None), (9002, "", "en", "s1", 0, None), (None, "w1 w2", "en", "s1", 5, None)]
    known = [(i, q, t) for i, q, t in labels if i % 2] + [(2, None, 0), (None, 1, 0), (4, 1, 0), (4, 0, 0)]
    df = spark.createDataFrame(docs + odd, DOCS).selectExpr("*", "'x' AS id", "'y' AS good", "0 AS label", "'z' AS number")
    scored = quality.classify(df, spark.createDataFrame(known, LABELS))
    assert scored.columns == [*df.columns, "quality_score"]
    rows = {r["doc_id"]: r for r in scored.collect()}
    assert len(rows) == 1503 and all(0 <= r["quality_score"] <= 1 for r in rows.values())
    unseen = [(rows[i]["keep"], q == 1 and t == 0) for i, q, t in labels if i % 2 == 0]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)


def test_without_labels_or_documents_everything_is_kept(spark):
    docs, labels = corpus(20)
    df, known = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    assert quality.classify(df, known.limit(0)).where("keep and quality_score = 0.5").count() == 20
    assert quality.classify(df.limit(0), known).count() == 0


def test_views_teach_each_other_with_documents_without_a_label(spark):
    docs, labels = corpus(1500)
    taught = []

    def co_train(documents, good, sure, train=quality.co_train):
        def watched(*state):
            found = list(sure(*state))
            taught.append(found)
            return found
        return train(documents, good, watched)

    original, quality.co_train = quality.co_train, co_train
    try:
        quality.train(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels[:700], LABELS))
    finally:
        quality.co_train = original
    assert len(taught) == quality.ROUNDS and all(len(found) > 100 for found in taught)
