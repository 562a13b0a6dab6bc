"""Data checks on hand-made bookings."""

from __future__ import annotations

from aerolith.operators import quality
from aerolith.sources.tables import TRAVELLERS_SCHEMA

from .helpers import bookings


def test_orphan_bookings_are_found_without_sorting_bookings(spark):
    # A sort would hold all bookings of one account in the memory of one task.
    table = bookings(spark, [(1, 1, "uk", "fr", None)] * 50 + [(2, 1, "uk", "fr", None), (None, 1, "uk", "fr", None)])
    listed = spark.createDataFrame([(1, "A", "B"), (1, "A", "B"), (None, "C", "D")], TRAVELLERS_SCHEMA)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.orphan_bookings(table, listed)
        assert [r.passenger_id for r in found.collect()] == [2]
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
