"""Per-passenger and per-country summaries built from the other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.operators import itinerary, traffic


def traveller_profile(bookings: DataFrame, travellers: DataFrame, country: str = "uk") -> DataFrame:
    """One row per non-null passenger id in bookings: bookings, distinct
    flights, first and last date, distinct countries among origins and dests,
    longest run outside ``country`` and a name from the passenger list.

    Every part is an aggregate keyed by passenger, so the four joins are
    between tables with one row per passenger and need no skew handling.
    """
    known = bookings.where(F.col("passenger_id").isNotNull())
    main = known.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("num_bookings"),
        F.count_distinct("flight_id").alias("num_flights"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    places = (
        known.select("passenger_id", F.explode(F.array("origin", "dest")).alias("c"))
        .where(F.col("c").isNotNull())
        .groupBy("passenger_id")
        .agg(F.count_distinct("c").alias("num_countries"))
    )
    runs = itinerary.longest_run(bookings, country).where(F.col("passenger_id").isNotNull())
    names = traffic.traveller_master(travellers)
    return (
        main.join(places, "passenger_id", "left")
        .join(runs, "passenger_id", "left")
        .join(names, "passenger_id", "left")
        .select(
            "passenger_id", "num_bookings", "num_flights", "first_date", "last_date",
            F.coalesce("num_countries", F.lit(0)).alias("num_countries"),
            "longest_run", "first_name", "last_name",
        )
    )


def country_visits(bookings: DataFrame) -> DataFrame:
    """Per non-null country: how often it occurs as a stop and how many
    distinct (non-null) passengers stopped there."""
    stops = itinerary.country_stops(bookings).where(F.col("country").isNotNull())
    return stops.groupBy("country").agg(
        F.count(F.lit(1)).alias("num_stops"),
        F.count_distinct("passenger_id").alias("num_passengers"),
    )


# Expected-result SQL (DuckDB dialect, over a view named bookings); tests compare.
COUNTRY_VISITS_SQL = itinerary.STOPS_SQL + """
SELECT country, count(*) AS num_stops, count(DISTINCT passenger_id) AS num_passengers
FROM labelled WHERE country IS NOT NULL GROUP BY country
"""
