"""Traffic totals for every combination of route and month, from stored partial results.

Bookings are reduced to one row for each route and month, with a count and a
sketch of its passengers.  Counts add up and sketches merge, so all totals follow
from these rows, and a new month adds rows without another look at older bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["origin", "dest", "year", "month"]

#: HyperLogLog sketches with 2^14 registers have a standard error of 0.8 %.  A total
#: off by 5 % is six standard errors away.  Small sketches are nearly exact.
REGISTERS_LOG2 = 14


def traffic_partials(bookings: DataFrame) -> DataFrame:
    """``origin, dest, year, month, num_bookings, passengers``: one row for each
    route and month, null being a value of its own; ``passengers`` is a sketch."""
    return bookings.groupBy("origin", "dest", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("num_bookings"), F.hll_sketch_agg("passenger_id", REGISTERS_LOG2).alias("passengers"))


def traffic_cube(partials: DataFrame) -> DataFrame:
    """Bookings and estimated distinct passengers for every subset of origin, dest,
    year and month, down to the grand total.

    ``grouped_by`` names the subset; the other columns are null.  Rows of
    ``partials`` for one route and month add up, whenever they were stored.
    """
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]
    totals = partials.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *names).alias("grouped_by"), F.sum("num_bookings").alias("num_bookings"),
        F.hll_sketch_estimate(F.hll_union_agg("passengers")).cast("double").alias("approx_passengers"))
    return totals.select("grouped_by", *DIMENSIONS, "num_bookings", "approx_passengers")


# DuckDB SQL with exact counts of passengers; tests compare within the error.
TRAFFIC_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(origin) = 0 THEN 'origin' END, CASE WHEN grouping(dest) = 0 THEN 'dest' END,
                 CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       origin, dest, CAST(year AS INT) AS year, CAST(month AS INT) AS month, count(*) AS num_bookings,
       CAST(count(DISTINCT passenger_id) AS DOUBLE) AS approx_passengers
FROM (SELECT *, year(flight_date) AS year, month(flight_date) AS month FROM bookings)
GROUP BY CUBE (origin, dest, year, month)
"""
