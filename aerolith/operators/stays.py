"""Who was in a country at the same time.

Two stays overlap from the later arrival on.  Days are cut into periods, and an
overlap belongs to the period in which it begins: the stay that begins there is
compared with the stays that last long enough from that period on.  Each stay
is thus compared as the later one in one period only, and every pair is found
once.  A country may hold a third of all travellers, so periods with many stays
are spread over a grid of bounded cells, as full flights are for companions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.operators.itinerary import stays
from aerolith.session import work_folder

#: Stays on each side of a grid cell: a task compares about CELL * CELL pairs for a cell.
CELL = 2048


def _on_grid(present: DataFrame, own: str, spread: str) -> DataFrame:
    """Each stay on its ``own`` line of the grid, in all of the lines ``spread``."""
    return present.withColumns({
        own: F.pmod(F.xxhash64("passenger_id", "from_date"), "grid"), spread: F.explode(F.expr("sequence(0L, grid - 1)"))}).drop("grid")


def overlapping_stays(bookings: DataFrame, min_days: int = 30, cell: int = CELL) -> DataFrame:
    """Pairs of passengers with at least ``min_days`` (1 or more) common days in a country.

    A stay lasts from a leg's date to that of the passenger's next leg, in the
    leg's dest; without a country or one of the dates it doesn't count.  One row
    for each pair of stays: days of separate stays aren't added up.
    """
    if min_days < 1:
        raise ValueError("min_days must be 1 or more")
    spark = bookings.sparkSession
    path = work_folder(spark, "long_stays")
    known = stays(bookings).where(F.col("country").isNotNull() & (F.date_diff("to_date", "from_date") >= min_days))
    known.write.parquet(path)
    known = spark.read.schema(known.schema).parquet(path)

    def period(day) -> F.Column:
        return F.floor(F.unix_date(day) / min_days)

    begun = known.withColumn("period", period("from_date"))
    there = known.withColumn("period", F.explode(F.sequence(period("from_date"), period(F.date_sub("to_date", min_days)))))
    grids = there.groupBy("country", "period").agg(F.ceil(F.count(F.lit(1)) / F.lit(cell)).alias("grid"))
    keys = ["country", "period", "line", "column"]
    later = _on_grid(begun.join(grids, ["country", "period"]), "line", "column").alias("later")
    earlier = _on_grid(there.join(grids, ["country", "period"]), "column", "line").alias("earlier")

    first = F.struct("earlier.from_date", "earlier.passenger_id") < F.struct("later.from_date", "later.passenger_id")
    apart = F.col("earlier.passenger_id") != F.col("later.passenger_id")
    until = F.least("earlier.to_date", "later.to_date")
    days = F.date_diff(until, F.col("later.from_date"))
    return later.join(earlier, keys).where(first & apart & (days >= min_days)).select(
        F.least("earlier.passenger_id", "later.passenger_id").alias("passenger_1_id"),
        F.greatest("earlier.passenger_id", "later.passenger_id").alias("passenger_2_id"),
        "country", F.col("later.from_date").alias("from_date"), until.alias("to_date"), days.alias("num_days"))


# DuckDB SQL for min_days = 30; tests compare.
OVERLAPPING_STAYS_SQL = """
WITH stays AS (
  SELECT passenger_id, dest AS country, flight_date AS from_date, lead(flight_date) OVER w AS to_date
  FROM bookings WHERE passenger_id IS NOT NULL
  WINDOW w AS (PARTITION BY passenger_id ORDER BY flight_date NULLS FIRST, flight_id NULLS FIRST,
               origin NULLS FIRST, dest NULLS FIRST)
)
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id, a.country,
       greatest(a.from_date, b.from_date) AS from_date, least(a.to_date, b.to_date) AS to_date,
       CAST(least(a.to_date, b.to_date) - greatest(a.from_date, b.from_date) AS INT) AS num_days
FROM stays a JOIN stays b ON a.country = b.country AND a.passenger_id < b.passenger_id
WHERE a.to_date - a.from_date >= 30 AND b.to_date - b.from_date >= 30
  AND least(a.to_date, b.to_date) - greatest(a.from_date, b.from_date) >= 30
"""


def stay_limits(bookings: DataFrame, window_days: int = 180, max_days: int = 90) -> DataFrame:
    """The most days each passenger spent in each country within any ``window_days``
    days in a row, and whether they exceed ``max_days``.

    The fullest window can always be moved until it ends with a stay, so one window
    is looked at for each day on which a stay ends.  A passenger is in one country
    at a time: of the stays that end in a window, only the first can begin before
    it.  Stays are summed up by last day first, so that a passenger and country
    have no more rows than the calendar has days.
    """
    ended = F.unix_date("to_date")
    days = stays(bookings).groupBy("passenger_id", "country", ended.alias("until")).agg(
        F.sum(F.date_diff("to_date", "from_date")).alias("days"), F.min(F.unix_date("from_date")).alias("since"))
    window = Window.partitionBy("passenger_id", "country").orderBy("until").rangeBetween(1 - window_days, 0)
    before = F.greatest(F.lit(0), F.col("until") - window_days - F.min("since").over(window))
    most = F.max("in_window").cast("int")
    return days.withColumn("in_window", F.sum("days").over(window) - before).groupBy("passenger_id", "country").agg(
        most.alias("most_days"), (most > max_days).alias("over_limit"))


# DuckDB SQL for 90 days of 180, which lists every day of every stay; tests compare.
STAY_LIMITS_SQL = """
WITH stays AS (
  SELECT passenger_id, dest AS country, flight_date AS from_date, lead(flight_date) OVER w AS to_date
  FROM bookings WHERE passenger_id IS NOT NULL
  WINDOW w AS (PARTITION BY passenger_id ORDER BY flight_date NULLS FIRST, flight_id NULLS FIRST,
               origin NULLS FIRST, dest NULLS FIRST)
), known AS (
  SELECT * FROM stays WHERE from_date IS NOT NULL AND to_date IS NOT NULL
), days AS (
  SELECT passenger_id, country, CAST(unnest(range(from_date, to_date, INTERVAL 1 DAY)) AS DATE) AS day FROM known
), windows AS (
  SELECT passenger_id, country, count(*) OVER (PARTITION BY passenger_id, country ORDER BY day
         RANGE BETWEEN INTERVAL 179 DAYS PRECEDING AND CURRENT ROW) AS days
  FROM days
  UNION ALL SELECT passenger_id, country, 0 FROM known
)
SELECT passenger_id, country, CAST(max(days) AS INT) AS most_days, max(days) > 90 AS over_limit
FROM windows GROUP BY passenger_id, country
"""
