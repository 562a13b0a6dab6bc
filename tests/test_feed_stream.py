"""A batch that was stopped while writing is replayed; the deliveries are made up."""

from __future__ import annotations

import datetime as dt

from aerolith.session import work_folder
from aerolith.sources.tables import TRAVELLERS_SCHEMA
from aerolith.streaming import feed_stream

from .helpers import feed_lines

HEADER = "passengerId,flightId,from,to,date"


def test_a_batch_stopped_at_any_table_can_be_replayed(spark, tmp_path):
    first = feed_lines(spark, {("a.csv", dt.datetime(2017, 3, 5)): [HEADER, "1,10,uk,fr,2017-03-04", "2,10,uk,fr,2017-03-04"]})
    second = feed_lines(spark, {
        ("a.csv", dt.datetime(2017, 3, 6)): [HEADER, "9,10,uk,fr,2017-03-04"],
        ("b.csv", dt.datetime(2017, 3, 6)): [HEADER, "1,11,fr,de,2017-03-05", "3,10,uk,fr,2017-03-04"]})
    for table in feed_stream.TABLES:
        store = tmp_path / table
        for batch, lines in enumerate((first, second)):
            # What a kill in the middle of a write leaves behind.
            (store / table / f"batch_id={batch}" / "_temporary").mkdir(parents=True)
            feed_stream.process_batch(spark, f"file://{store}", lines, batch)
        at = f"file://{store}"
        rows = {(r["passenger_id"], r["flight_id"]) for r in feed_stream.ingested_bookings(spark, at).collect()}
        assert rows == {(1, 10), (2, 10), (1, 11), (3, 10)}
        pairs = {tuple(r) for r in feed_stream.flown_together(spark, at, 1).collect()}
        assert pairs == {(1, 2, 1), (1, 3, 1), (2, 3, 1)}
        assert {tuple(r) for r in feed_stream.longest_run(spark, at).collect()} == {(1, 2), (2, 1), (3, 1)}


def test_reports_before_anything_has_landed(spark):
    store = work_folder(spark, "empty_store")
    travellers = spark.createDataFrame([], TRAVELLERS_SCHEMA)
    reports = [feed_stream.ingested_bookings(spark, store), feed_stream.delivery_audit(spark, store),
               feed_stream.flights_per_month(spark, store), feed_stream.frequent_flyers(spark, store, travellers),
               feed_stream.flown_together(spark, store), feed_stream.longest_run(spark, store)]
    assert all(report.columns and report.isEmpty() for report in reports)
