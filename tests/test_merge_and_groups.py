"""Upsert, reconciliation, travel groups, sketches and the next-destination
model, on small made-up tables and against brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from aerolith.operators import graph, model
from aerolith.plans import jobs

from .helpers import bookings

D1, D2 = dt.date(2017, 1, 1), dt.date(2017, 1, 2)
T1, T2 = dt.datetime(2017, 1, 3), dt.datetime(2017, 1, 9)

FEED_SCHEMA = (
    "passenger_id long, flight_id long, origin string, dest string, flight_date date, "
    "landed_at timestamp, file_name string, line_no int"
)


def test_travel_groups_match_union_find(spark):
    rng = random.Random(11)
    edges = {(a, b) for a, b in ((rng.randint(1, 80), rng.randint(1, 80)) for _ in range(70)) if a < b}
    edges |= {(1, n) for n in range(100, 140)}  # a hub
    pairs = spark.createDataFrame([(a, b, 3) for a, b in edges],
                                  "passenger_1_id long, passenger_2_id long, flights_together long")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for x in list(parent):
        comps[find(x)].append(x)
    want = {x: (min(c), len(c)) for c in comps.values() for x in c}
    got = {r[0]: (r[1], r[2]) for r in graph.travel_groups(pairs).collect()}
    assert got == want


def test_history_ends_in_the_merged_table(spark, data_root):
    for tables in ("sf0.001", "odd"):
        history = jobs.booking_history(spark, f"{data_root}/{tables}")
        merged = jobs.booking_upsert(spark, f"{data_root}/{tables}").distinct()
        current = history.where("valid_to IS NULL").select(*merged.columns)
        assert current.exceptAll(merged).count() == 0 and merged.exceptAll(current).count() == 0
        assert history.where("valid_from >= valid_to").count() == 0


def test_a_long_shuffled_chain_is_one_component(spark):
    ids = list(range(5000))
    random.Random(3).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    rows = graph.connected_components(chain, "a", "b").collect()
    assert len(rows) == 5000 and {r["component"] for r in rows} == {0}


def test_components_ignore_loops_repeats_and_nulls(spark):
    edges = spark.createDataFrame([(1, 1), (5, 3), (3, 5), (3, 9), (None, 3), (7, None), (8, 7)], "a long, b long")
    rows = {tuple(r) for r in graph.connected_components(edges, "a", "b").collect()}
    assert rows == {(3, 3), (5, 3), (9, 3), (7, 7), (8, 7)}
    assert graph.connected_components(edges.limit(0), "a", "b").count() == 0


def test_model_holds_out_last_leg_and_matches_baseline(spark, data_root):
    b = jobs.read_bookings(spark, f"{data_root}/sf0.001")
    preds = model.next_country_predictions(b)
    acc = model.held_out_accuracy(preds).collect()[0]
    assert acc["model"] >= acc["baseline"] - 0.01
    per_passenger = b.where(F.col("passenger_id").isNotNull()).groupBy("passenger_id").count()
    assert preds.count() == per_passenger.where("count >= 3").count()


def test_rounds_of_components_are_stored_as_tables(spark):
    links = graph.connected_components(spark.range(4).selectExpr("id AS a", "id + 1 AS b"), "a", "b")
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_predictions_dont_order_the_legs_again(spark):
    start = dt.date(2017, 1, 1)
    rows = [(p, 10 * p + i, *leg, start + dt.timedelta(days=i)) for p in range(4) for i, leg in enumerate([("uk", "fr"), ("fr", "uk"), ("uk", "fr")])]
    predictions = model.next_country_predictions(bookings(spark, rows + [(9, 90 + i, None, "es", start) for i in range(3)]))
    assert {r[0]: r[1] for r in predictions.collect()} == {0: "fr", 1: "fr", 2: "fr", 3: "fr", 9: "fr"}
    assert "row_number" not in predictions._jdf.queryExecution().optimizedPlan().toString()
