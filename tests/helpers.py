"""Builders for small hand-made tables."""

from __future__ import annotations

import datetime as dt

from aerolith.sources.tables import BOOKINGS_SCHEMA, FEED_LINES_SCHEMA

START = dt.date(2017, 1, 1)


def bookings_from_stops(spark, stops_by_passenger: dict[int | None, list[str | None]]):
    """One leg per adjacent pair of stops, on consecutive days."""
    rows = []
    flight = 1
    for pid, stops in stops_by_passenger.items():
        for i in range(len(stops) - 1):
            rows.append((pid, flight, stops[i], stops[i + 1], START + dt.timedelta(days=i)))
            flight += 1
    return spark.createDataFrame(rows, BOOKINGS_SCHEMA)


def bookings(spark, rows):
    return spark.createDataFrame(rows, BOOKINGS_SCHEMA)


def feed_lines(spark, files: dict[tuple[str, dt.datetime], list[str]]):
    rows = []
    for (name, landed), lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, landed))
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)
