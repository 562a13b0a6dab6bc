"""Passages that repeat go, first occurrences and shorter repeats stay."""

from __future__ import annotations

import random

from aerolith.llm import line_dedup

SCHEMA = "doc_id long, text string, removed_words string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(10**9)}" for _ in range(n)) + "."


def cleaned(spark, rows):
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    return {(r["doc_id"], r["text"]): r["removed_words"] for r in line_dedup.remove_repeated_passages(df).collect()}


def test_pieces_join_to_the_text():
    for text in (b"", b"a. b! c?\n\nd", b"\n\n", b"nul\0in. Here\nx Y", "é. ü\n".encode()):
        assert b"".join(line_dedup.pieces(text)) == text


def test_repeats_of_fifty_words_go_wherever_they_sit(spark):
    rng = random.Random(1)
    shared = " ".join(sentence(rng, 11) for _ in range(5))
    short = " ".join(sentence(rng, 7) for _ in range(7))
    own = [sentence(rng, 30) for _ in range(8)]
    rows = [
        (1, f"{own[0]} {shared} {own[1]}"),
        (2, f"{own[2]}\n{shared}\n{own[3]}"),
        (3, f"{own[4]} {short} {own[5]}"),
        (4, f"{own[6]} {short} {own[7]}"),
        (5, shared),
        (6, None), (7, ""), (None, "no id"),
    ]
    got = cleaned(spark, rows)
    assert got == {
        rows[0]: 0, (2, f"{own[2]}\n{own[3]}"): 55, rows[2]: 0, rows[3]: 0, (5, ""): 55,
        (6, None): 0, (7, ""): 0, (None, "no id"): 0,
    }


def test_a_passage_may_begin_in_the_middle_of_a_sentence(spark):
    rng = random.Random(5)
    shared = " ".join(start + sentence(rng, 13) for start in ("The ", "É", "A ", "О"))
    rows = [(i, f"{sentence(rng, 9)[:-1]} {shared} {sentence(rng, 9)}") for i in range(3)]
    got = cleaned(spark, rows)
    assert got == {rows[0]: 0} | {(i, t.replace(shared + " ", "")): 54 for i, t in rows[1:]}


def test_null_bytes_do_not_change_the_pieces():
    text = "one. Two three\nFour É Five".encode()
    assert line_dedup.pieces(text + b"\0")[:-1] == line_dedup.pieces(text)[:-1] != [text]


def test_repeats_inside_a_document_and_repeated_rows(spark):
    rng = random.Random(2)
    line = sentence(rng, 60)
    short = sentence(rng, 10)
    twice = f"{line}\nmiddle\n{line}\n"
    periodic = " ".join([short] * 12)
    got = cleaned(spark, [(1, twice), (2, periodic), (3, "same id"), (3, "same id"), (3, line)])
    assert got == {(1, f"{line}\nmiddle\n"): 60, (2, " ".join([short] * 5) + " "): 70, (3, "same id"): 0, (3, ""): 60}


def test_matches_brute_force(spark):
    rng = random.Random(3)
    pool = [sentence(rng, n) for n in (4, 9, 14, 21, 33, 55) for _ in range(6)]
    docs = []
    for i in range(60):
        start = rng.randrange(len(pool) - 6)
        docs.append((i, "\n".join(pool[start:start + rng.randrange(1, 7)] + rng.sample(pool, 2))))
    seen, want = set(), {}
    for i, text in docs:
        parts, runs = text.split("\n"), []
        for a in range(len(parts)):
            for b in range(a + 1, len(parts) + 1):
                if sum(len(p.split()) for p in parts[a:b]) >= 50:
                    runs.append((tuple(parts[a:b]), a, b))
        gone = {k for run, a, b in runs if run in seen for k in range(a, b)}
        seen.update(run for run, _, _ in runs)
        want[i] = [p for k, p in enumerate(parts) if k not in gone]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split("\n") for r in line_dedup.remove_repeated_passages(df).collect()}
    assert {i: [p for p in t if p] for i, t in got.items()} == want


def test_empty_table(spark):
    assert line_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passages_begin_and_end_at_any_word(spark):
    rng = random.Random(6)
    words = lambda n: sentence(rng, n)[:-1].split()
    shared, short, junk = words(50), words(49), ["no"] * 130
    docs = [words(rng.randrange(3, 90)) + part + words(rng.randrange(3, 90)) for part in [shared, short, junk] * 45]
    edited = words(400)
    for at in (60, 100, 170, 230, 279, 330):
        docs.append(edited[:at] + ["edit"] + edited[at + 1:])
    seen, want = {}, {}
    for i, doc in enumerate(docs):
        gone = set()
        for k in range(len(doc) - 49):
            first = seen.setdefault(tuple(doc[k:k + 50]), (i, k))
            if first[0] != i or k >= first[1] + 50:
                gone.update(range(k, k + 50))
        want[i] = [w for k, w in enumerate(doc) if k not in gone]
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split() for r in line_dedup.remove_repeated_passages(df).collect()}
    assert got == want
    assert len(want[3]) == len(docs[3]) - 50 and want[4] == docs[4]
