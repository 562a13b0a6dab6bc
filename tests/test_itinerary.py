"""Itinerary operators on hand-made itineraries, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from aerolith.functions import ordered
from aerolith.functions.ordered import scan_in_order
from aerolith.operators import cotravel, itinerary

from .helpers import bookings, bookings_from_stops

# (stops, excluded country, longest run, longest distinct run)
RUN_CASES = [
    (["UK", "FR", "US", "CN", "UK", "DE", "UK"], "UK", 3, 3),
    (["CG", "IR", "SE", "PK"], "UK", 4, 4),
    (["FR", "UK", "ES", "DE", "UK"], "UK", 2, 2),
    (["UK", "ES", "DE", "UK"], "UK", 2, 2),
    (["uk", "uk"], "uk", 0, 0),
    (["fr", "uk"], "uk", 1, 1),
    (["uk", "fr", "us", "fr", "us"], "uk", 4, 2),
    (["fr", "fr"], "uk", 2, 1),
    (["fr", "us", "fr", "us", "uk", "cn", "de", "nl"], "uk", 4, 3),
    (["UK", "FR"], "uk", 2, 2),
    (["fr", None, "uk"], "uk", 2, 1),
    ([" uk", "uk", "UK"], "uk", 1, 1),
]


@pytest.mark.parametrize("stops,country,expected,distinct", RUN_CASES)
def test_longest_run_examples(spark, stops, country, expected, distinct):
    df = bookings_from_stops(spark, {7: stops})
    assert itinerary.longest_run(df, country).collect()[0]["longest_run"] == expected
    assert itinerary.longest_run_distinct(df, country).collect()[0]["longest_run"] == distinct
    paths = itinerary.itineraries(df)
    assert itinerary.longest_run_from_paths(paths, country).collect()[0]["longest_run"] == expected


def test_out_of_order_rows_and_null_passenger(spark):
    df = bookings(
        spark,
        [
            (14, 3, "SE", "PK", dt.date(2017, 1, 3)),
            (14, 4, "CN", "SE", dt.date(2017, 1, 1)),
            (None, 5, "NL", "TJ", dt.date(2017, 1, 5)),
            (None, 6, "TJ", "UK", None),
        ],
    )
    stops = {
        (r["passenger_id"], r["stop_no"]): r["country"]
        for r in itinerary.country_stops(df).collect()
    }
    assert stops == {
        (14, 0): "CN", (14, 1): "SE", (14, 2): "PK",
        (None, 0): "TJ", (None, 1): "UK", (None, 2): "TJ",
    }
    runs = {r["passenger_id"]: r["longest_run"] for r in itinerary.longest_run(df, "UK").collect()}
    assert runs == {14: 3, None: 1}


def test_away_runs_keep_empty_runs(spark):
    df = bookings_from_stops(spark, {1: ["uk", "uk", "fr", "uk"], 2: ["fr", "de"]})
    got = sorted(tuple(r) for r in itinerary.away_runs(df, "uk").collect())
    assert got == [(1, 1, 0), (1, 2, 1), (1, 3, 0), (2, 0, 2)]


@pytest.mark.parametrize("chunk_rows", [20, 400, 250_000])
def test_scan_matches_plain_window_with_hot_key(spark, chunk_rows):
    # A made-up table where one key holds most rows: every key is cut into chunks, only that one, or none.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        pid = 1000 if i % 3 else rng.choice([None, 1, 2, 3])
        rows.append((pid, rng.randint(1, 50), rng.choice(["uk", "fr", None]),
                     rng.choice(["uk", "fr", "de"]), dt.date(2017, 1, 1) + dt.timedelta(days=rng.randint(0, 30))))
    df = bookings(spark, rows).dropDuplicates()
    order = ["flight_date", "flight_id", "origin", "dest"]
    scanned = scan_in_order(
        df, "passenger_id", order, position="pos",
        running_sums={"uk_so_far": F.when(F.col("dest") == "uk", 1).otherwise(0)},
        previous={"prev_dest": "dest"}, first={"first_origin": "origin"},
        key_rows="n", chunk_rows=chunk_rows,
    )
    from pyspark.sql import Window
    w = Window.partitionBy("passenger_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    plain = df.select(
        "*",
        (F.row_number().over(w) - 1).alias("pos"),
        F.sum(F.when(F.col("dest") == "uk", 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("uk_so_far"),
        F.lag("dest").over(w).alias("prev_dest"),
        F.first("origin").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first_origin"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )
    cols = ["passenger_id", "pos", "uk_so_far", "prev_dest", "first_origin", "n"]
    assert sorted(map(tuple, scanned.select(cols).collect()), key=repr) == sorted(
        map(tuple, plain.select(cols).collect()), key=repr
    )


def test_running_itineraries_same_day_legs_enter_together(spark):
    df = bookings(
        spark,
        [
            (1, 2, "fr", "uk", dt.date(2017, 1, 2)),
            (1, 1, "uk", "fr", dt.date(2017, 1, 2)),
            (1, 3, "uk", "de", dt.date(2017, 1, 5)),
            (1, 4, "de", "es", None),
        ],
    )
    got = {
        r["flight_id"]: [(p["origin"], p["dest"]) for p in r["path"]]
        for r in itinerary.running_itineraries(df).collect()
    }
    assert got[4] == [("de", "es")]
    assert got[1] == got[2] == [("de", "es"), ("uk", "fr"), ("fr", "uk")]
    assert got[3] == [("de", "es"), ("uk", "fr"), ("fr", "uk"), ("uk", "de")]


def test_running_itineraries_match_a_search_through_all_legs(spark):
    # Made-up bookings with repeated rows, null passengers, null dates and one busy account.
    rng = random.Random(5)
    day = lambda: rng.choice([None, *(dt.date(2017, 1, d) for d in range(1, 9))])
    rows = [(rng.choice([None, 1, 1000, 1000, 1000]), rng.randint(1, 9), rng.choice(["uk", "fr", None]), "de", day())
            for _ in range(150)]
    rows += rows[:10]
    known = lambda v: (v is not None, v or 0) if not isinstance(v, str) else (True, v)
    first = lambda d: d or dt.date.min
    in_order = sorted(rows, key=lambda r: (first(r[4]), *map(known, r[1:4])))
    want = [(p, f, d, [(o, t) for q, _, o, t, e in in_order if q == p and first(e) <= first(d)]) for p, f, _, _, d in rows]
    got = [(r[0], r[1], r[2], [tuple(leg) for leg in r[3]]) for r in itinerary.running_itineraries(bookings(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_flight_rank_dense_with_null_first(spark):
    df = bookings(
        spark,
        [
            (1, 1, "a", "b", dt.date(2017, 1, 5)),
            (1, 2, "a", "b", dt.date(2017, 1, 5)),
            (1, 3, "a", "b", None),
            (1, 4, "a", "b", dt.date(2017, 1, 9)),
        ],
    )
    got = {r["flight_id"]: r["flight_rank"] for r in itinerary.flight_rank(df).collect()}
    assert got == {3: 1, 1: 2, 2: 2, 4: 3}


def test_ordered_scan_takes_more_tasks_for_more_rows(spark, monkeypatch):
    rows = [(p, f, "a", "b", dt.date(2017, 1, 1)) for p in range(100) for f in range(5)]
    monkeypatch.setattr(ordered, "TASK_ROWS", 20)
    legs = itinerary.ordered_legs(bookings(spark, rows))
    in_task = legs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in in_task) == 500
    assert max(r["count"] for r in in_task) <= 100


def test_runs_are_summed_up_where_their_legs_were_ordered(spark):
    df = bookings_from_stops(spark, {1: ["uk", "fr", "de", "uk"], 2: ["fr", "uk"], None: ["us", "fr"]})
    for runs in (itinerary.longest_run(df), itinerary.away_runs(df), itinerary.longest_run_distinct(df),
                 cotravel.leaderboard(itinerary.longest_run(df), "longest_run", ["passenger_id"])):
        assert runs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
