"""Traffic operators: flights, bookings and names.

Counting notes shared by everything here:
* a *flight* is a distinct ``flight_id``; all rows with a null id together
  form one flight, dated by the earliest non-null ``flight_date`` of its rows;
* a *booking* is a row; repeated rows count again wherever bookings are
  counted, and never where distinct flights or passengers are counted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.columns import in_date_range
from aerolith.session import written

BOOKING_COLUMNS = ["passenger_id", "flight_id", "origin", "dest", "flight_date"]


def flight_dates(bookings: DataFrame) -> DataFrame:
    """One row per flight with its date (earliest non-null date, or null).

    A partial aggregate collapses each flight map-side before the shuffle,
    so a flight with many bookings costs no more than a small one.
    """
    return bookings.groupBy("flight_id").agg(F.min("flight_date").alias("flight_date"))


def flights_per_month(bookings: DataFrame) -> DataFrame:
    """Distinct flights per calendar month of the year (years merged).

    ``month`` is null for flights without any date.
    """
    return (
        flight_dates(bookings)
        .groupBy(F.month("flight_date").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("num_flights"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def flights_per_year_month(bookings: DataFrame) -> DataFrame:
    """Distinct flights per calendar month, years kept apart."""
    return (
        flight_dates(bookings)
        .groupBy(
            F.year("flight_date").cast("int").alias("year"),
            F.month("flight_date").cast("int").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("num_flights"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def unique_flights(bookings: DataFrame) -> DataFrame:
    """One representative booking per flight id (null ids are one flight).

    The representative is the first row by date, passenger, origin and dest,
    each ascending with nulls last.  Each key is encoded as ``(is null,
    value)`` inside a struct so ``min`` picks it; ``min`` aggregates partially,
    so no flight is ever gathered whole.
    """
    ranked = F.struct(
        F.col("flight_date").isNull().alias("k1"), F.col("flight_date").alias("flight_date"),
        F.col("passenger_id").isNull().alias("k2"), F.col("passenger_id").alias("passenger_id"),
        F.col("origin").isNull().alias("k3"), F.col("origin").alias("origin"),
        F.col("dest").isNull().alias("k4"), F.col("dest").alias("dest"),
    )
    first = bookings.groupBy("flight_id").agg(F.min(ranked).alias("_first"))
    return first.select(
        F.col("_first.passenger_id").alias("passenger_id"),
        "flight_id",
        F.col("_first.origin").alias("origin"),
        F.col("_first.dest").alias("dest"),
        F.col("_first.flight_date").alias("flight_date"),
    )


def bookings_per_passenger(bookings: DataFrame) -> DataFrame:
    """Bookings per passenger id; null ids form one group."""
    return bookings.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("num_flights"))


def top_passengers(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` groups with the most flights, lowest id first on ties (null first).

    Sort plus limit plans as a top-k: each task keeps its best ``n`` rows and
    only those are merged.
    """
    return counts.orderBy(
        F.col("num_flights").desc(), F.col("passenger_id").asc_nulls_first()
    ).limit(n)


def attach_names(rows: DataFrame, travellers: DataFrame) -> DataFrame:
    """Left-join names onto a small ``rows`` table (bounded by a top-k).

    The passenger list is first cut down to the ids in ``rows`` with a
    broadcast semi-join, so the list itself is never shuffled or broadcast;
    only ``rows``, whose size the caller bounds, is.
    """
    ids = rows.select("passenger_id").where(F.col("passenger_id").isNotNull())
    names = travellers.join(F.broadcast(ids), "passenger_id", "left_semi")
    return rows.join(names, "passenger_id", "left")


def frequent_flyers(bookings: DataFrame, travellers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` passengers with the most bookings, with their names.

    The null id competes as one group.  A passenger listed twice in the
    passenger list appears twice, so the result may exceed ``n`` rows.
    """
    top = top_passengers(bookings_per_passenger(bookings), n)
    return (
        attach_names(top, travellers)
        .select("passenger_id", "num_flights", "first_name", "last_name")
        .orderBy(
            F.col("num_flights").desc(),
            F.col("passenger_id").asc_nulls_first(),
            F.col("first_name").asc_nulls_first(),
            F.col("last_name").asc_nulls_first(),
        )
    )


def busiest_flights(bookings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` flights with the most distinct passengers (ties by flight id)."""
    per_flight = (
        bookings.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.count_distinct("passenger_id").alias("num_passengers"))
    )
    return per_flight.orderBy(F.col("num_passengers").desc(), F.col("flight_id").asc()).limit(n)


def passengers_per_flight(bookings: DataFrame) -> DataFrame:
    """Per flight id: bookings (all rows) and distinct non-null passengers."""
    return (
        bookings.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("num_bookings"),
            F.count_distinct("passenger_id").alias("num_passengers"),
        )
    )


def country_flows(bookings: DataFrame) -> DataFrame:
    """Bookings and distinct flights per (origin, dest) as stored; null is a value."""
    return bookings.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("num_bookings"),
        F.count_distinct("flight_id").alias("num_flights"),
    )


def route_seasonality(bookings: DataFrame) -> DataFrame:
    """Bookings and distinct flights per route (origin, dest as stored, null a
    value) and calendar month of a known date, to show when each route peaks.

    ``share_of_route`` is the month's share of the route's dated bookings; the
    route totals come from a window over the already aggregated table, whose
    size is bounded by routes times twelve months.
    """
    per_month = (
        bookings.where(F.col("flight_date").isNotNull())
        .groupBy("origin", "dest", F.month("flight_date").cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("num_bookings"),
            F.count_distinct("flight_id").alias("num_flights"),
        )
    )
    route = Window.partitionBy("origin", "dest")
    return per_month.withColumn(
        "share_of_route", F.col("num_bookings") / F.sum("num_bookings").over(route)
    )


def monthly_active_travellers(bookings: DataFrame) -> DataFrame:
    """Distinct passengers and bookings per (year, month) of a known date."""
    return (
        bookings.where(F.col("flight_date").isNotNull())
        .groupBy(
            F.year("flight_date").cast("int").alias("year"),
            F.month("flight_date").cast("int").alias("month"),
        )
        .agg(
            F.count_distinct("passenger_id").alias("num_passengers"),
            F.count(F.lit(1)).alias("num_bookings"),
        )
    )


def traveller_retention(bookings: DataFrame) -> DataFrame:
    """Of those who first flew in a month, how many flew again in each later month.

    Each passenger is reduced to the set of months in which they flew, which the
    calendar bounds, in one shuffle.  What follows has a row for each pair of months.
    """
    known = bookings.where(F.col("passenger_id").isNotNull() & F.col("flight_date").isNotNull())
    months = known.groupBy("passenger_id").agg(F.collect_set(F.trunc("flight_date", "month")).alias("months"))
    flown = months.select(F.array_min("months").alias("first"), F.explode("months").alias("later"))
    flown = written(flown.groupBy("first", "later").agg(F.count(F.lit(1)).alias("passengers")), "months_flown")
    cohorts = flown.where("first = later").select("first", F.col("passengers").alias("cohort_size"))
    later = flown.select("later").distinct()
    return cohorts.join(later, F.col("later") > F.col("first")).join(flown, ["first", "later"], "left").select(
        F.year("first").alias("first_year"), F.month("first").alias("first_month"), F.year("later").alias("year"),
        F.month("later").alias("month"), "cohort_size", F.coalesce("passengers", F.lit(0)).cast("long").alias("num_returned"))


def flights_in_range(
    bookings: DataFrame, start: str | _dt.date, end: str | _dt.date
) -> DataFrame:
    """Bookings dated from ``start`` to ``end`` inclusive (pushed to the scan)."""
    return bookings.where(in_date_range("flight_date", start, end))


def bookings_with_names(bookings: DataFrame, travellers: DataFrame) -> DataFrame:
    """Every booking with the passenger's names; unknown ids keep null names.

    A plain left join: the passenger list grows with the data, so it is not
    forced into a broadcast; adaptive execution broadcasts it when it is small
    and splits the pooled account's partition when it is skewed.
    """
    names = travellers.where(F.col("passenger_id").isNotNull())
    return bookings.join(names, "passenger_id", "left").select(
        *BOOKING_COLUMNS, "first_name", "last_name"
    )


def traveller_master(travellers: DataFrame) -> DataFrame:
    """One row per non-null passenger id; names taken together from one row.

    The smallest ``(first_name, last_name)`` pair is kept, which makes the
    choice deterministic and aggregates partially.
    """
    return (
        travellers.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(F.min(F.struct("first_name", "last_name")).alias("_name"))
        .select("passenger_id", "_name.first_name", "_name.last_name")
    )


def travellers_without_bookings(travellers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Passenger-list rows whose non-null id never occurs in bookings.

    Booking ids are de-duplicated first (map-side), so the pooled account
    becomes one row before the anti-join.
    """
    booked = bookings.select("passenger_id").where(F.col("passenger_id").isNotNull()).distinct()
    return travellers.where(F.col("passenger_id").isNotNull()).join(
        booked, "passenger_id", "left_anti"
    )


# Expected-result SQL (DuckDB dialect, over views named after the tables) stating
# what each operator returns with the standard parameters; tests compare.
FLIGHTS_PER_MONTH_SQL = """
SELECT CAST(month(flight_date) AS INTEGER) AS month, count(*) AS num_flights
FROM (SELECT flight_id, min(flight_date) AS flight_date FROM bookings GROUP BY flight_id)
GROUP BY 1
"""

FLIGHTS_PER_YEAR_MONTH_SQL = """
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(*) AS num_flights
FROM (SELECT flight_id, min(flight_date) AS flight_date FROM bookings GROUP BY flight_id)
GROUP BY 1, 2
"""

UNIQUE_FLIGHTS_SQL = """
SELECT passenger_id, flight_id, origin, dest, flight_date FROM bookings
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY flight_date NULLS LAST,
        passenger_id NULLS LAST, origin NULLS LAST, dest NULLS LAST) = 1
"""

BOOKINGS_PER_PASSENGER_SQL = """
SELECT passenger_id, count(*) AS num_flights FROM bookings GROUP BY passenger_id
"""

FREQUENT_FLYERS_SQL = """
WITH counts AS (SELECT passenger_id, count(*) AS num_flights FROM bookings GROUP BY passenger_id),
top AS (SELECT * FROM counts ORDER BY num_flights DESC, passenger_id ASC NULLS FIRST LIMIT 100)
SELECT top.passenger_id, top.num_flights, t.first_name, t.last_name
FROM top LEFT JOIN travellers t ON t.passenger_id = top.passenger_id
"""

BUSIEST_FLIGHTS_SQL = """
SELECT flight_id, count(DISTINCT passenger_id) AS num_passengers FROM bookings
WHERE flight_id IS NOT NULL GROUP BY flight_id
ORDER BY num_passengers DESC, flight_id LIMIT 20
"""

PASSENGERS_PER_FLIGHT_SQL = """
SELECT flight_id, count(*) AS num_bookings, count(DISTINCT passenger_id) AS num_passengers
FROM bookings WHERE flight_id IS NOT NULL GROUP BY flight_id
"""

COUNTRY_FLOWS_SQL = """
SELECT origin, dest, count(*) AS num_bookings, count(DISTINCT flight_id) AS num_flights
FROM bookings GROUP BY origin, dest
"""

MONTHLY_ACTIVE_TRAVELLERS_SQL = """
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(DISTINCT passenger_id) AS num_passengers, count(*) AS num_bookings
FROM bookings WHERE flight_date IS NOT NULL GROUP BY 1, 2
"""

ROUTE_SEASONALITY_SQL = """
SELECT origin, dest, CAST(month(flight_date) AS INTEGER) AS month, count(*) AS num_bookings,
       count(DISTINCT flight_id) AS num_flights,
       count(*) / sum(count(*)) OVER (PARTITION BY origin, dest) AS share_of_route
FROM bookings WHERE flight_date IS NOT NULL GROUP BY origin, dest, month(flight_date)
"""

FLIGHTS_IN_RANGE_SQL = """
SELECT * FROM bookings WHERE flight_date BETWEEN DATE '2017-01-01' AND DATE '2017-03-01'
"""

BOOKINGS_WITH_NAMES_SQL = """
SELECT b.passenger_id, b.flight_id, b.origin, b.dest, b.flight_date, t.first_name, t.last_name
FROM bookings b LEFT JOIN travellers t ON t.passenger_id = b.passenger_id
"""

TRAVELLERS_WITHOUT_BOOKINGS_SQL = """
SELECT * FROM travellers t WHERE t.passenger_id IS NOT NULL
AND t.passenger_id NOT IN (SELECT passenger_id FROM bookings WHERE passenger_id IS NOT NULL)
"""

TRAVELLER_RETENTION_SQL = """
WITH flown AS (
  SELECT DISTINCT passenger_id, date_trunc('month', flight_date) AS month FROM bookings
  WHERE passenger_id IS NOT NULL AND flight_date IS NOT NULL
), cohorts AS (SELECT passenger_id, min(month) AS first FROM flown GROUP BY passenger_id),
sizes AS (SELECT first, count(*) AS cohort_size FROM cohorts GROUP BY first)
SELECT CAST(year(s.first) AS INT) AS first_year, CAST(month(s.first) AS INT) AS first_month,
       CAST(year(m.month) AS INT) AS year, CAST(month(m.month) AS INT) AS month, cohort_size,
       (SELECT count(*) FROM flown f JOIN cohorts c USING (passenger_id)
        WHERE c.first = s.first AND f.month = m.month) AS num_returned
FROM sizes s JOIN (SELECT DISTINCT month FROM flown) m ON m.month > s.first
"""
