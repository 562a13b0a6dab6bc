"""What spreads along flights in date order: journeys and infections.

Both grow in rounds.  A round takes only what the round before improved one flight
further, and the work ends when nothing improves.  A chain of flights needs a later
date for each, so the number of rounds is bounded by the calendar and usually small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import in_date_range, is_country, parse_day
from aerolith.operators.traffic import flight_dates
from aerolith.session import written


def earliest_arrival(bookings: DataFrame, start: str | _dt.date = "2017-01-01") -> DataFrame:
    """The earliest day on which each country can be reached from each other one.

    A journey takes one flight after another, each on a later date than the one
    before, from ``start`` on.  It doesn't matter who booked them.  Pairs of
    countries without a journey have no row.
    """
    known = bookings.where((F.col("origin") != F.col("dest")) & (F.col("flight_date") >= F.lit(parse_day(start))))
    # One row for each route; the calendar bounds its dates.
    routes = written(known.groupBy("origin", "dest").agg(F.collect_set("flight_date").alias("dates")), "routes")
    pair = ["from_country", "to_country"]
    reached = written(routes.select(F.col("origin").alias("from_country"), F.col("dest").alias("to_country"),
                                    F.array_min("dates").alias("arrival_date")), "reached")
    improved = reached
    while not improved.isEmpty():
        arrival = F.array_min(F.filter("dates", lambda day: day > F.col("arrival_date")))
        onward = improved.join(routes, F.col("to_country") == F.col("origin")).where(F.col("from_country") != F.col("dest")).select(
            "from_country", F.col("dest").alias("to_country"), arrival.alias("sooner")).groupBy(*pair).agg(F.min("sooner").alias("sooner"))
        better = onward.join(reached, pair, "left").where(
            F.col("sooner") < F.coalesce("arrival_date", F.date_add("sooner", 1)))
        improved = written(better.select(*pair, F.col("sooner").alias("arrival_date")), "improved")
        reached = written(reached.unionByName(improved).groupBy(*pair).agg(F.min("arrival_date").alias("arrival_date")), "reached")
    return reached


def exposure_tracing(
    bookings: DataFrame, country: str, start: str | _dt.date, end: str | _dt.date
) -> DataFrame:
    """Everyone whom an infection could have reached through shared flights.

    The first cases left ``country`` between ``start`` and ``end``.  Whoever is
    exposed exposes everyone aboard the flights they take on later dates.
    ``exposed_on`` is the earliest date for each passenger; ``flight_id`` the
    smallest flight on which it happened, null for a first case.

    A flight has one date, so it passes the infection on once: each flight's
    passengers are looked up in one round only.
    """
    dates = flight_dates(bookings.where(F.col("flight_id").isNotNull())).where(F.col("flight_date").isNotNull())
    members = bookings.where(F.col("passenger_id").isNotNull()).groupBy("flight_id", "passenger_id").agg(
        F.max(is_country("origin", country)).alias("left_country"))
    aboard = written(members.join(dates, "flight_id"), "aboard")
    first = aboard.where(F.col("left_country") & in_date_range("flight_date", start, end))
    first = written(first.groupBy("passenger_id").agg(F.min("flight_date").alias("exposed_on")), "first_cases")

    exposed = improved = first
    flights = None
    while not improved.isEmpty():
        taken = aboard.join(improved, "passenger_id").where(F.col("flight_date") > F.col("exposed_on")).select("flight_id").distinct()
        if flights is not None:
            taken = taken.join(flights, "flight_id", "left_anti")
        taken = written(taken, "exposing_flights")
        flights = taken if flights is None else flights.unionByName(taken)
        met = aboard.join(taken, "flight_id").groupBy("passenger_id").agg(F.min("flight_date").alias("sooner"))
        better = met.join(exposed, "passenger_id", "left").where(F.col("exposed_on").isNull() | (F.col("sooner") < F.col("exposed_on")))
        improved = written(better.select("passenger_id", F.col("sooner").alias("exposed_on")), "newly_exposed")
        exposed = written(exposed.unionByName(improved).groupBy("passenger_id").agg(F.min("exposed_on").alias("exposed_on")), "exposed")
    if flights is None:
        return exposed.withColumn("flight_id", F.lit(None).cast("long"))
    caught = aboard.join(flights, "flight_id").join(exposed, "passenger_id").where(F.col("flight_date") == F.col("exposed_on"))
    caught = caught.groupBy("passenger_id").agg(F.min("flight_id").alias("flight_id"))
    return exposed.join(caught, "passenger_id", "left").select("passenger_id", "exposed_on", "flight_id")
