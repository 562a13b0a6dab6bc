"""Fingerprints by definition, and groups compared with all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from aerolith.llm import simhash_dedup as sd


def test_fingerprint_by_definition_and_in_parts():
    rng = random.Random(1)
    text = " ".join(rng.choice(["A", "bé", "Cc", "d\te", " f"]) for _ in range(150_000))
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").split(" ")
    want = 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    for bit in range(64):
        want |= (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
    assert sd.simhash(text.encode()) % (1 << 64) == want
    assert sd.simhash(b" \n") == 0
    assert sd.simhash(b"Two words") % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)


def brute_force(codes, max_bits):
    label = list(range(len(codes)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, x in enumerate(codes):
        for j in range(i):
            if (x ^ codes[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                label[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(codes))]


def close_codes(rng, centres, copies, flips):
    codes = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(copies):
            codes.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(flips))))
    return sorted(codes)


def check_groups(spark, codes, max_bits):
    df = spark.createDataFrame([(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)], "node long, fp long")
    links = sd.near_links(df, max_bits).collect()
    label = list(range(len(codes)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        label[max(a, b)] = min(a, b)
    assert [find(i) for i in range(len(codes))] == brute_force(codes, max_bits)


def test_links_equal_all_pairs(spark, monkeypatch):
    codes = close_codes(random.Random(2), 40, 25, 7)
    check_groups(spark, codes, 4)
    for_many = sd.block_masks(10**9, 4)
    assert len(for_many) > 5
    monkeypatch.setattr(sd, "block_masks", lambda distinct, max_bits: for_many)
    check_groups(spark, codes, 4)


def test_a_large_group_is_split_without_losing_links(spark, monkeypatch):
    codes = close_codes(random.Random(3), 2, 400, 9)
    monkeypatch.setattr(sd, "GROUP_ROWS", 64)
    check_groups(spark, codes, 4)


def test_gray_rank_inverts_the_gray_code():
    n = np.arange(1000, dtype=np.uint64)
    assert (sd.gray_rank(n ^ n >> np.uint64(1)) == n).all()


def test_groups_of_odd_rows(spark):
    rows = [(5, "one two three four five"), (3, "One  two\nTHREE four five"), (9, None), (7, ""), (8, " \t"),
            (11, "something else entirely, not close"), (5, "one two three four five"), (None, "")]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    got = sd.near_duplicates(df)
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in got.collect()) == [
        (-1, 7), (3, 3), (5, 3), (5, 3), (7, 7), (8, 7), (9, 7), (11, 11)]
    assert {r["fingerprint"] for r in got.where(F.col("component_id") == 7).collect()} == {"0" * 16}
    assert sd.near_duplicates(df.limit(0)).collect() == []
