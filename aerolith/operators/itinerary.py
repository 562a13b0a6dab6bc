"""Itinerary operators: stops, runs away from a country, ordered paths.

A passenger's legs are ordered by date, flight, origin and dest (nulls first).
The stops are the first leg's origin followed by every leg's dest; later
origins are not stops, so a leg that departs from somewhere else than the
previous arrival leaves no trace here (``quality.itinerary_breaks`` reports
those legs).  Rows with a null passenger id form one passenger.

All per-passenger sequence work goes through ``scan_in_order``, so a pooled
account holding a large share of all bookings is processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import LEG_ORDER, is_country
from aerolith.functions.ordered import scan_in_order

LEG_COLUMNS = ["passenger_id", "flight_id", "origin", "dest", "flight_date"]


def _country_flag(column: str, country: str):
    return F.when(is_country(column, country), 1).otherwise(0)


def stops_with_runs(
    bookings: DataFrame, countries: Sequence[str] = (), summary: Callable[[DataFrame], DataFrame] = lambda stops: stops
) -> DataFrame:
    """One row per stop: ``passenger_id, stop_no, country`` plus, for each
    listed country ``c``, ``run_<i>``: the number of stops equal to ``c`` at or
    before this stop (the id of the run the stop belongs to).  A ``summary`` of them
    by passenger is made where they were put in order."""
    legs = bookings.select(*LEG_COLUMNS)
    sums = {f"_dest_hits_{i}": _country_flag("dest", c) for i, c in enumerate(countries)}
    def stop(stop_no, value, origin_stop: bool):
        fields = [stop_no.cast("int").alias("stop_no"), value.alias("country")]
        for i, c in enumerate(countries):
            head = F.when(is_country("_first_origin", c), 1).otherwise(0)
            run = head if origin_stop else head + F.col(f"_dest_hits_{i}")
            fields.append(run.cast("int").alias(f"run_{i}"))
        return F.struct(*fields)

    origin_stop = stop(F.lit(0), F.col("origin"), True)
    dest_stop = stop(F.col("leg_no") + 1, F.col("dest"), False)
    stops = F.when(F.col("leg_no") == 0, F.array(origin_stop, dest_stop)).otherwise(
        F.array(dest_stop)
    )
    return scan_in_order(
        legs,
        "passenger_id",
        LEG_ORDER,
        position="leg_no",
        running_sums=sums,
        first={"_first_origin": "origin"},
        summary=lambda scanned: summary(scanned.select("passenger_id", F.inline(stops))),
    )


def ordered_legs(bookings: DataFrame, country: str = "uk") -> DataFrame:
    """Every booking as a numbered leg of its passenger's itinerary.

    ``leg_no`` counts from 1, ``previous_dest`` is where the leg before arrived,
    and ``run_id`` is the ``away_runs`` run that holds the leg's dest.
    """
    legs = scan_in_order(
        bookings.select(*LEG_COLUMNS), "passenger_id", LEG_ORDER, position="_before",
        running_sums={"_visits": _country_flag("dest", country)},
        previous={"previous_dest": "dest"}, first={"_first_origin": "origin"},
    )
    started = F.when(is_country("_first_origin", country), 1).otherwise(0)
    return legs.select(
        "passenger_id", (F.col("_before") + 1).cast("int").alias("leg_no"), "flight_id", "origin", "dest", "flight_date",
        "previous_dest", (started + F.col("_visits")).cast("int").alias("run_id"),
    )


ORDERED_LEGS_SQL = """
SELECT passenger_id, row_number() OVER w AS leg_no, flight_id, origin, dest, flight_date,
       lag(dest) OVER w AS previous_dest,
       CAST(count(*) FILTER (dest = 'uk') OVER w
            + CASE WHEN first_value(origin) OVER w = 'uk' THEN 1 ELSE 0 END AS INT) AS run_id
FROM bookings
WINDOW w AS (PARTITION BY passenger_id ORDER BY flight_date NULLS FIRST, flight_id NULLS FIRST,
             origin NULLS FIRST, dest NULLS FIRST ROWS UNBOUNDED PRECEDING)
"""


def stays(bookings: DataFrame) -> DataFrame:
    """``passenger_id, country, from_date, to_date``: from each leg's arrival to
    the passenger's next leg, where both dates are known.  The time after the
    last leg is no stay."""
    known = bookings.where(F.col("passenger_id").isNotNull()).select(*LEG_COLUMNS)
    legs = scan_in_order(known, "passenger_id", LEG_ORDER, position="_before",
                         previous={"country": "dest", "from_date": "flight_date"})
    legs = legs.where((F.col("_before") > 0) & F.col("from_date").isNotNull() & F.col("flight_date").isNotNull())
    return legs.select("passenger_id", "country", "from_date", F.col("flight_date").alias("to_date"))


def days_in_country(bookings: DataFrame) -> DataFrame:
    """Days that each passenger spent in each country between arriving and flying on.

    A stay lasts from a leg's date to the next leg's; stays with an unknown date
    and the time after the last leg don't count.  Null is a country of its own.
    """
    return stays(bookings).groupBy("passenger_id", "country").agg(
        F.sum(F.date_diff("to_date", "from_date")).cast("long").alias("num_days"))


DAYS_IN_COUNTRY_SQL = """
SELECT passenger_id, dest AS country, CAST(sum(left_on - flight_date) AS BIGINT) AS num_days
FROM (SELECT *, lead(flight_date) OVER w AS left_on, lead(1) OVER w AS flies_on
      FROM bookings WHERE passenger_id IS NOT NULL
      WINDOW w AS (PARTITION BY passenger_id ORDER BY flight_date NULLS FIRST, flight_id NULLS FIRST,
                   origin NULLS FIRST, dest NULLS FIRST))
WHERE flies_on = 1 AND left_on IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
"""


def country_stops(bookings: DataFrame) -> DataFrame:
    """Each passenger's flat sequence of countries: stop 0 is the first origin,
    stop k the k-th leg's dest.  A passenger with r legs has r + 1 stops."""
    return stops_with_runs(bookings).select("passenger_id", "stop_no", "country")


def away_runs(bookings: DataFrame, country: str = "uk") -> DataFrame:
    """Stretches between visits to ``country``.

    A stop equal to ``country`` opens a new run, so run 0 holds the stops
    before the first visit.  ``stops`` counts the run's stops that are not
    the country; runs of length 0 (two visits in a row, a visit at the end)
    are kept, and passengers who never visit have a single run 0.
    """
    return stops_with_runs(bookings, [country], lambda stops: _run_lengths(stops, country))


def _run_lengths(stops: DataFrame, country: str) -> DataFrame:
    return stops.groupBy("passenger_id", F.col("run_0").alias("run_id")).agg(
        F.sum(F.when(is_country("country", country), 0).otherwise(1))
        .cast("int")
        .alias("stops")
    )


def longest_run(bookings: DataFrame, country: str = "uk") -> DataFrame:
    """Each passenger's longest run of consecutive stops outside ``country``.

    Exact, case-sensitive matching; a null stop is not the country and so
    extends a run.  Passengers who never leave score 0 and keep their row.
    """
    return stops_with_runs(bookings, [country], lambda stops: _run_lengths(stops, country).groupBy("passenger_id").agg(
        F.max("stops").cast("int").alias("longest_run")
    ))


def longest_run_multi(bookings: DataFrame, countries: Sequence[str]) -> DataFrame:
    """``longest_run`` for several countries at once, from a single ordered scan.

    One row per passenger and listed country."""
    countries = list(countries)
    stops = stops_with_runs(bookings, countries)
    per_country = F.array(
        *[
            F.struct(
                F.lit(c).alias("target"),
                F.col(f"run_{i}").alias("run_id"),
                F.when(is_country("country", c), 0).otherwise(1).alias("away"),
            )
            for i, c in enumerate(countries)
        ]
    )
    exploded = stops.select("passenger_id", F.inline(per_country))
    runs = exploded.groupBy("passenger_id", "target", "run_id").agg(F.sum("away").alias("stops"))
    return runs.groupBy("passenger_id", F.col("target").alias("country")).agg(
        F.max("stops").cast("int").alias("longest_run")
    )


def longest_run_distinct(bookings: DataFrame, country: str = "uk") -> DataFrame:
    """The most distinct countries visited in one stretch away from ``country``.

    Runs as in ``away_runs``; a run scores its distinct non-null stops other
    than the country.  Never larger than ``longest_run``.
    """
    elsewhere = F.when(
        F.col("country").isNotNull() & ~is_country("country", country), F.col("country")
    )

    def longest(stops: DataFrame) -> DataFrame:
        runs = stops.groupBy("passenger_id", "run_0").agg(F.count_distinct(elsewhere).alias("score"))
        return runs.groupBy("passenger_id").agg(F.max("score").cast("int").alias("longest_run"))

    return stops_with_runs(bookings, [country], longest)


def _path_element(prefix_cols: Sequence[str]):
    return F.struct(*[F.col(c) for c in prefix_cols])


def itineraries(bookings: DataFrame) -> DataFrame:
    """One row per passenger: ``path``, its legs as ``(origin, dest)`` in leg order.

    The path is the output itself, so one passenger's legs end up in one row;
    the sort happens inside that row's array (by date, flight, origin, dest,
    nulls first), not in a global sort.
    """
    keyed = _path_element(["flight_date", "flight_id", "origin", "dest"])
    grouped = bookings.groupBy("passenger_id").agg(F.collect_list(keyed).alias("_legs"))
    return grouped.select(
        "passenger_id",
        F.transform(
            F.sort_array("_legs"),
            lambda leg: F.struct(leg["origin"].alias("origin"), leg["dest"].alias("dest")),
        ).alias("path"),
    )


def running_itineraries(bookings: DataFrame) -> DataFrame:
    """For every booking, the passenger's legs dated on or before its day.

    Legs of the same day enter together; a null date counts as earlier than
    every date.  The output is quadratic in a passenger's legs by definition, but
    no step before it is: each passenger has one path, each day the number of
    legs up to it, and a booking takes that many legs off the path.
    """
    days = bookings.groupBy("passenger_id", "flight_date").agg(F.count(F.lit(1)).alias("_legs"))
    days = scan_in_order(days, "passenger_id", ["flight_date"], position=None, running_sums={"_up_to": F.col("_legs")})
    days = days.select(F.col("passenger_id").alias("_day_of"), F.col("flight_date").alias("_day"), F.col("_up_to").cast("int"))
    paths = itineraries(bookings).select(F.col("passenger_id").alias("_path_of"), F.col("path").alias("_path"))
    legs = bookings.select("passenger_id", "flight_id", "flight_date").join(
        days, F.col("passenger_id").eqNullSafe(F.col("_day_of")) & F.col("flight_date").eqNullSafe(F.col("_day")))
    return legs.join(paths, F.col("passenger_id").eqNullSafe(F.col("_path_of"))).select(
        "passenger_id", "flight_id", "flight_date", F.slice("_path", F.lit(1), F.col("_up_to")).alias("path"))


def flight_rank(bookings: DataFrame) -> DataFrame:
    """Every booking with the dense rank of its date among its passenger's dates.

    Null dates rank first.  Ranks are computed on the distinct
    ``(passenger, date)`` pairs, whose count per passenger is bounded by the
    calendar, and joined back null-safely.
    """
    days = bookings.select("passenger_id", "flight_date").distinct()
    ranked = scan_in_order(
        days, "passenger_id", ["flight_date"], position="_day_no"
    ).select(
        F.col("passenger_id").alias("_r_pid"),
        F.col("flight_date").alias("_r_date"),
        (F.col("_day_no") + 1).cast("int").alias("flight_rank"),
    )
    joined = bookings.join(
        ranked,
        F.col("passenger_id").eqNullSafe(F.col("_r_pid"))
        & F.col("flight_date").eqNullSafe(F.col("_r_date")),
        "inner",
    )
    return joined.select(*LEG_COLUMNS, "flight_rank")


def longest_run_from_paths(paths: DataFrame, country: str = "uk") -> DataFrame:
    """Longest run outside ``country`` for itinerary arrays that already exist.

    The stops are the first element's origin followed by every dest; a fold
    over the array keeps ``(current run, best run)``, all inside the JVM.
    """
    stops = F.concat(
        F.array(F.col("path")[0]["origin"]),
        F.transform("path", lambda leg: leg["dest"]),
    )
    start = F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best"))

    def step(acc, stop):
        grown = acc["cur"] + 1
        return F.when(is_country(stop, country), F.struct(F.lit(0).alias("cur"), acc["best"].alias("best"))).otherwise(
            F.struct(grown.alias("cur"), F.greatest(acc["best"], grown).alias("best"))
        )

    return paths.select(
        "passenger_id",
        F.aggregate(stops, start, step, lambda acc: acc["best"]).cast("int").alias("longest_run"),
    )


# Expected-result SQL (DuckDB dialect, over a view named bookings) stating what the
# operators return with country 'uk'; tests compare.  LEGS_SQL and STOPS_SQL
# are the shared prefix: legs in order, then the stops with their run ids.
_LEG_ORDER_SQL = (
    "flight_date ASC NULLS FIRST, flight_id ASC NULLS FIRST, "
    "origin ASC NULLS FIRST, dest ASC NULLS FIRST"
)

STOPS_SQL = f"""
WITH legs AS (
  SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY {_LEG_ORDER_SQL}) AS leg_no
  FROM bookings
), stops AS (
  SELECT passenger_id, 0 AS stop_no, origin AS country FROM legs WHERE leg_no = 1
  UNION ALL
  SELECT passenger_id, leg_no AS stop_no, dest AS country FROM legs
), labelled AS (
  SELECT *, sum(CASE WHEN country = 'uk' THEN 1 ELSE 0 END)
              OVER (PARTITION BY passenger_id ORDER BY stop_no) AS run_id
  FROM stops
)
"""

COUNTRY_STOPS_SQL = STOPS_SQL + """
SELECT passenger_id, CAST(stop_no AS INTEGER) AS stop_no, country FROM labelled
"""

AWAY_RUNS_SQL = STOPS_SQL + """
SELECT passenger_id, CAST(run_id AS INTEGER) AS run_id,
       CAST(count(*) FILTER (WHERE country IS DISTINCT FROM 'uk') AS INTEGER) AS stops
FROM labelled GROUP BY passenger_id, run_id
"""

LONGEST_RUN_SQL = f"""
SELECT passenger_id, CAST(max(stops) AS INTEGER) AS longest_run FROM ({AWAY_RUNS_SQL})
GROUP BY passenger_id
"""

LONGEST_RUN_DISTINCT_SQL = STOPS_SQL + """
, runs AS (
  SELECT passenger_id, run_id, count(DISTINCT country) FILTER (WHERE country <> 'uk') AS score
  FROM labelled GROUP BY passenger_id, run_id
)
SELECT passenger_id, CAST(max(score) AS INTEGER) AS longest_run FROM runs GROUP BY passenger_id
"""

LONGEST_RUN_MULTI_SQL = " UNION ALL ".join(
    f"SELECT passenger_id, '{c}' AS country, longest_run FROM ("
    + LONGEST_RUN_SQL.replace("'uk'", f"'{c}'")
    + ")"
    for c in ("uk", "fr", "us")
)

LONGEST_RUN_TOP20_SQL = f"""
SELECT * FROM ({LONGEST_RUN_SQL})
ORDER BY longest_run DESC, passenger_id ASC NULLS FIRST LIMIT 20
"""

FLIGHT_RANK_SQL = """
SELECT passenger_id, flight_id, origin, dest, flight_date,
       CAST(dense_rank() OVER (PARTITION BY passenger_id ORDER BY flight_date ASC NULLS FIRST)
            AS INTEGER) AS flight_rank
FROM bookings
"""

ITINERARIES_SQL = f"""
SELECT passenger_id,
       list({{'origin': origin, 'dest': dest}} ORDER BY {_LEG_ORDER_SQL}) AS path
FROM bookings GROUP BY passenger_id
"""
