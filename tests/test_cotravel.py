"""Co-travel pairs on hand-made flights, and the grid split of full flights."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolith.operators import cotravel

from .helpers import bookings

D = dt.date(2017, 1, 1)


def test_cooccurrence_example(spark):
    # Two friends fly out and back; a third passenger joins them on the way back.
    rows = [(p, 1, "a", "b", D) for p in (1, 2)] + [(p, 2, "b", "a", D) for p in (1, 2, 3)] + [(4, 3, "a", "c", D)]
    got = {(r[0], r[1]): r[2] for r in cotravel.cooccurrence(bookings(spark, rows)).collect()}
    assert got == {(1, 1): 2, (2, 2): 2, (3, 3): 1, (4, 4): 1, (1, 2): 2, (1, 3): 1, (2, 3): 1}


def test_repeated_rows_multiply_and_threshold_is_inclusive(spark):
    rows = [(1, 10, "a", "b", D)] * 2 + [(2, 10, "a", "b", D)] * 3 + [(3, 11, "a", "b", None), (2, 11, "a", "b", D)]
    rows += [(None, 10, "a", "b", D), (4, None, "a", "b", D)]
    df = bookings(spark, rows)
    counts = {(r[0], r[1]): r[2] for r in cotravel.shared_flight_counts(df).collect()}
    assert counts == {(1, 2): 6, (2, 3): 1}
    assert [tuple(r) for r in cotravel.flown_together(df, 6).collect()] == [(1, 2, 6)]
    spans = {(r[0], r[1]): tuple(r)[2:] for r in cotravel.shared_flight_spans(df).collect()}
    assert spans[(2, 3)] == (0, None, None)
    assert spans[(1, 2)] == (6, D, D)
    assert cotravel.passenger_pairs(df).count() == 7


def _brute_force_counts(rows):
    by_flight = {}
    for pid, fid, *_ in rows:
        if pid is not None and fid is not None:
            by_flight.setdefault(fid, []).append(pid)
    counts = Counter()
    for pids in by_flight.values():
        for a, b in itertools.combinations(pids, 2):
            if a != b:
                counts[(min(a, b), max(a, b))] += 1
    return dict(counts)


def test_grid_split_matches_brute_force(spark):
    # A made-up table with one very full flight and seat blocks, split into a
    # grid with a tiny cell so that every flight uses several tasks.
    rng = random.Random(5)
    rows = [(rng.randint(1, 400), 1, "uk", "es", D) for _ in range(600)]
    rows += [(1000, 2, "uk", "es", D)] * 50 + [(p, 2, "uk", "es", D) for p in range(1, 30)]
    rows += [(rng.randint(1, 60), rng.randint(3, 40), "fr", "de", D) for _ in range(300)]
    df = bookings(spark, rows)
    got = {(r[0], r[1]): r[2] for r in cotravel.shared_flight_counts(df, cell=7).collect()}
    assert got == _brute_force_counts(rows)


def test_similarity_pruning_is_exact(spark):
    rng = random.Random(9)
    rows = [(rng.randint(1, 30), rng.randint(1, 25), "a", "b", D) for _ in range(500)]
    df = bookings(spark, rows)
    flights = {}
    for pid, fid, *_ in rows:
        flights.setdefault(pid, set()).add(fid)
    want = {}
    for a, b in itertools.combinations(sorted(flights), 2):
        shared = len(flights[a] & flights[b])
        j = shared / len(flights[a] | flights[b])
        if shared >= 3 and j >= 0.5:
            want[(a, b)] = (shared, round(j, 12))
    got = {(r[0], r[1]): (r[2], round(r[3], 12)) for r in cotravel.traveller_similarity(df, 3, 0.5, cell=4).collect()}
    assert got == want


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"\bExchange hashpartitioning", plan))


def test_pairs_take_few_shuffles(spark):
    df = bookings(spark, [(p, f, "a", "b", D) for p in range(5) for f in range(5)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        # The plan lists both sides of the self-join; Spark runs equal shuffles once.
        assert _shuffles(cotravel.shared_flight_counts(df)) <= 5
        assert _shuffles(cotravel.shared_flight_spans(df)) <= 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_full_flights_joined_by_shuffle_give_the_same_pairs(spark, monkeypatch):
    rows = [(p, f, "a", "b", D + dt.timedelta(days=p % 2)) for f in range(4) for p in range(3, 20 + f)]
    df = bookings(spark, rows)
    want = sorted(map(tuple, cotravel.shared_flight_spans(df).collect()))
    assert {r[:2]: r[2] for r in want} == _brute_force_counts(rows)
    assert sorted(map(tuple, cotravel.shared_flight_spans(df, cell=5).collect())) == want
    monkeypatch.setattr(cotravel, "BROADCAST_FLIGHTS", 2)
    assert sorted(map(tuple, cotravel.shared_flight_spans(df, cell=5).collect())) == want


def test_added_counts_are_what_new_bookings_change(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 12), rng.randint(1, 6), "a", "b", D) for _ in range(120)]
    before, after = _brute_force_counts(rows[:80]), _brute_force_counts(rows)
    added = cotravel.added_pair_counts(bookings(spark, rows[:80]), bookings(spark, rows[80:]), cell=5)
    assert {(r[0], r[1]): r[2] for r in added.collect()} == {
        k: n - before.get(k, 0) for k, n in after.items() if n > before.get(k, 0)}


def test_pairs_are_counted_in_as_many_tasks_as_they_need(spark, monkeypatch):
    # Passenger 0 is on every flight, so even their own pairs are dealt to several tasks.
    rng = random.Random(8)
    rows = [(rng.randint(1, 60), f, "a", "b", D) for f in range(40) for _ in range(12)] + [(0, f, "a", "b", D) for f in range(40)]
    df = bookings(spark, rows)
    monkeypatch.setattr(cotravel, "PAIRS_IN_TASK", 50)
    monkeypatch.setattr(cotravel, "BOOKINGS_IN_TASK", 15)
    counts = cotravel.shared_flight_counts(df)
    assert {(r[0], r[1]): r[2] for r in counts.collect()} == _brute_force_counts(rows)
    tasks = counts.groupBy(F.spark_partition_id(), "passenger_1_id").count().collect()
    assert len({r[0] for r in tasks}) > 20
    assert len([r for r in tasks if r["passenger_1_id"] == 0]) > 1


@pytest.mark.parametrize(("cell", "most"), [(2048, 200), (4, 200), (4, 3), (2048, 1)])
def test_frequent_pairs_equal_all_pairs_with_enough_occurrences(spark, cell, most):
    rng = random.Random(5)
    rows = [(rng.randrange(25), rng.randrange(12), "uk", "fr", dt.date(2017, 1, 1)) for _ in range(130)]
    rows += [(1, 50, "uk", "fr", None)] * 3 + [(2, 50, "uk", "fr", None), (None, 50, "uk", "fr", None), (2, None, "uk", "fr", None)]
    members = cotravel.flight_members(bookings(spark, rows))
    total = Counter(
        (a[0], b[0]) for a in rows for b in rows if None not in (*a[:2], *b[:2]) and a[1] == b[1] and a[0] < b[0])
    for least in (2, 3, 6):
        want = sorted((*pair, n) for pair, n in total.items() if n >= least)
        found = cotravel.frequent_pairs(members, least, cell, most).select("passenger_1_id", "passenger_2_id", "n")
        assert sorted(map(tuple, found.collect())) == want


def test_pairs_are_final_where_they_are_formed(spark):
    # The seats are shuffled; the pairs, of which there are many more, are not.
    df = bookings(spark, [(p, f, "a", "b", D) for p in range(5) for f in range(5)])
    for counts in (cotravel.shared_flight_counts(df), cotravel.shared_flight_spans(df)):
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" in plan.split("Exchange")[0]


@pytest.mark.parametrize("within", [True, False])
@pytest.mark.parametrize("at_once", [1, 7, 1 << 20])
def test_meetings_looked_at_in_parts(monkeypatch, at_once, within):
    monkeypatch.setattr(cotravel, "MEETINGS_AT_ONCE", at_once)
    rng = random.Random(4)
    seats = {(rng.randrange(9), rng.randrange(-20, 20), rng.choice([None, D, D + dt.timedelta(days=400), dt.date(1950, 5, 5)])): rng.choice([1, 1, 1, 3])
             for _ in range(150)}
    lists = [{"side": -1 if within else p % 2, "flight_id": f, "m": m, "flight_date": d, "passengers": [p]} for (f, p, d), m in seats.items()]
    types = pa.schema({"side": pa.int32(), "flight_id": pa.int64(), "m": pa.int64(), "flight_date": pa.date32(), "passengers": pa.list_(pa.int64())})
    batches = pa.Table.from_pylist(lists, types).to_batches(max_chunksize=40)
    want = {}
    for ((f, p, _), m), ((g, q, day), n) in itertools.product(seats.items(), repeat=2):
        if f == g and p < q and (within or p % 2 != q % 2):
            count, days = want.setdefault((p, q), [0, []])
            want[p, q] = [count + m * n * (day is not None), days + [day] * (day is not None)]
    want = {pair: (n, min(days, default=None), max(days, default=None)) for pair, (n, days) in want.items()}
    found = [tuple(row.values()) for batch in cotravel._count_meetings(iter(batches)) for row in batch.to_pylist()]
    assert len(found) == len(want) and {row[:2]: row[2:] for row in found} == want


def test_frequent_pairs_with_an_account_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(cotravel, "LARGE_ACCOUNT", 30)
    rng = random.Random(6)
    rows = [(1000, f, "uk", "es", D) for f in range(12) for _ in range(f + 1)] + [(rng.randrange(20), rng.randrange(12), "uk", "es", D) for _ in range(90)]
    df = bookings(spark, rows)
    lists = cotravel._flights_taken(cotravel.flight_members(df).withColumn("m", F.lit(1)), 200).where("passenger_id < 1000")
    assert lists.count() == len({r[0] for r in rows} - {1000})
    usable = df.select("flight_id", "passenger_id", F.lit(1).alias("m"))
    assert cotravel._flights_taken(usable, 200).where("passenger_id = 1000 AND busy").count() > 1
    want = sorted((*pair, n) for pair, n in _brute_force_counts(rows).items() if n >= 3)
    assert sorted(map(tuple, cotravel.flown_together(df, 3).collect())) == want


@pytest.mark.parametrize("at_once", [1, 40, 1 << 20])
def test_many_passengers_with_the_same_flights_are_compared_in_parts(monkeypatch, at_once):
    monkeypatch.setattr(cotravel, "MEETINGS_AT_ONCE", at_once)
    taken = pa.table({"passenger_id": pa.array(range(30)), "flight_id": [[1, 5, 9]] * 30, "m": [[1, 1, 1]] * 30})
    none = np.empty(0, "int64")
    seats = [batch for batch in cotravel._seats_by_task(iter(taken.to_batches(7)), 1, none, none, "int64")]
    found = list(cotravel._meeting_again(iter(seats), 3))
    assert sorted(tuple(r.values()) for batch in found for r in batch.to_pylist()) == [(a, b, 3) for a, b in itertools.combinations(range(30), 2)]
    assert all(len(batch) <= max(at_once, 29) + 29 for batch in found)


def test_degrees_take_the_pairs_once(spark):
    pairs = spark.createDataFrame([(1, 2, 3), (1, 3, 5)], "passenger_1_id long, passenger_2_id long, flights_together long")
    degrees = cotravel.cotravel_degree(pairs)
    assert sorted(map(tuple, degrees.collect())) == [(1, 2, 5), (2, 1, 3), (3, 1, 5)]
    assert degrees._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_dates_are_looked_up_for_the_pairs_that_are_kept(spark):
    rows = [(p, f, "a", "b", D + dt.timedelta(days=f)) for f in range(5) for p in range(6) if p < 3 or f < 4]
    df, seen = bookings(spark, rows), []

    def top(pairs):
        seen.append(pairs.columns)
        return cotravel.leaderboard(pairs, "flights_together", ["passenger_1_id", "passenger_2_id"], 2)

    kept = cotravel.flown_together_in_range(df, 3, D, D + dt.timedelta(days=9), keep=top)
    assert sorted(map(tuple, kept.collect())) == [(0, p, 5, D, D + dt.timedelta(days=4)) for p in (1, 2)]
    assert seen == [["passenger_1_id", "passenger_2_id", "flights_together"]]
