"""Data-quality checks.  Each returns the violating rows (or counts) as a
DataFrame; an empty result means the assumption holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import LEG_ORDER
from aerolith.functions.ordered import scan_in_order

BOOKING_COLUMNS = ["passenger_id", "flight_id", "origin", "dest", "flight_date"]


def holds(violations: DataFrame) -> bool:
    """True when a check found nothing; reads at most one row."""
    return violations.isEmpty()


def same_day_flights(bookings: DataFrame) -> DataFrame:
    """Passengers with more than one booking on one day (nulls group as values)."""
    return (
        bookings.groupBy("passenger_id", "flight_date")
        .agg(F.count(F.lit(1)).alias("num_flights"))
        .where(F.col("num_flights") > 1)
    )


def itinerary_breaks(bookings: DataFrame) -> DataFrame:
    """Legs that do not depart from where the passenger's previous leg arrived.

    Legs in leg order; a break is any leg after the first whose origin is not
    null-safely equal to the previous leg's dest.  Uses the skew-safe ordered
    scan, so a pooled account does not land in a single task.
    """
    scanned = scan_in_order(
        bookings.select(*BOOKING_COLUMNS),
        "passenger_id",
        LEG_ORDER,
        position="_leg_no",
        previous={"previous_dest": "dest"},
    )
    return scanned.where(
        (F.col("_leg_no") > 0) & ~F.col("origin").eqNullSafe(F.col("previous_dest"))
    ).select(*BOOKING_COLUMNS, "previous_dest")


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls per column in one pass; one row per column, in column order."""
    columns = columns or df.columns
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
    )
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(
        f"stack({len(columns)}, {pairs}) AS (column_name, num_nulls)"
    )


def null_passenger_ids(travellers: DataFrame) -> DataFrame:
    """Passenger records without an id, as stored."""
    return travellers.where(F.col("passenger_id").isNull())


def orphan_bookings(bookings: DataFrame, travellers: DataFrame) -> DataFrame:
    """Bookings whose non-null passenger id is missing from the passenger list.

    The list's ids are de-duplicated before the anti-join.  A hash table of them
    lets bookings pass unsorted, so an account with very many takes no memory.
    """
    known = travellers.select("passenger_id").where(F.col("passenger_id").isNotNull()).distinct()
    return bookings.where(F.col("passenger_id").isNotNull()).join(
        known.hint("shuffle_hash"), "passenger_id", "left_anti"
    )


def duplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Rows loaded more than once, with the number of copies (nulls equal)."""
    return (
        bookings.groupBy(*BOOKING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def flight_id_conflicts(bookings: DataFrame) -> DataFrame:
    """Flight ids seen with more than one date, origin or dest (exact text)."""
    return (
        bookings.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(
            F.count_distinct("flight_date").alias("num_dates"),
            F.count_distinct("origin").alias("num_origins"),
            F.count_distinct("dest").alias("num_dests"),
        )
        .where((F.col("num_dates") > 1) | (F.col("num_origins") > 1) | (F.col("num_dests") > 1))
    )


def duplicate_traveller_ids(travellers: DataFrame) -> DataFrame:
    """Ids listed more than once and how many distinct name versions they have."""
    return (
        travellers.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct(F.struct("first_name", "last_name")).alias("num_versions"),
        )
        .where(F.col("num_rows") > 1)
    )


def split_complete(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: distinct complete rows, and rows with any null."""
    complete = F.lit(True)
    for c in BOOKING_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    clean = bookings.where(complete).distinct()
    quarantine = bookings.where(~complete)
    return clean, quarantine


def quality_summary(bookings: DataFrame, travellers: DataFrame) -> DataFrame:
    """All checks reduced to a violation count and a pass flag, one row each.

    One ordered scan of the bookings serves all their checks: its rows are summed
    up by passenger and day, then by passenger, where the shuffle has put them.
    """
    legs = scan_in_order(bookings.select(*BOOKING_COLUMNS), "passenger_id", LEG_ORDER, position="_leg_no",
                         previous={"previous_dest": "dest"})
    nulls = sum((F.col(c).isNull().cast("int") for c in BOOKING_COLUMNS), F.lit(0))
    days = legs.groupBy("passenger_id", "flight_date").agg(
        F.count(F.lit(1)).alias("legs"), F.sum(nulls).alias("nulls"),
        F.count_if((F.col("_leg_no") > 0) & ~F.col("origin").eqNullSafe(F.col("previous_dest"))).alias("breaks"))
    passengers = days.groupBy("passenger_id").agg(
        F.sum("legs").alias("legs"), F.sum("nulls").alias("nulls"), F.sum("breaks").alias("breaks"),
        F.count_if(F.col("legs") > 1).alias("full_days"))
    ids = travellers.select("passenger_id").where(F.col("passenger_id").isNotNull()).distinct().withColumn("listed", F.lit(True))
    orphan = F.col("passenger_id").isNotNull() & F.col("listed").isNull()
    found = passengers.join(ids, "passenger_id", "left").agg(
        F.sum("full_days").alias("same_day_flights"), F.sum("breaks").alias("itinerary_breaks"),
        F.sum("nulls").alias("bookings_nulls"), F.sum(F.when(orphan, F.col("legs"))).alias("orphan_bookings"))
    unnamed = null_passenger_ids(travellers).agg(F.count(F.lit(1)).alias("null_passenger_ids"))

    def counts(row: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("num_violations"))
                 for c in row.columns]
        return row.select(F.inline(F.array(*pairs)))

    return counts(found).unionByName(counts(unnamed)).withColumn("passed", F.col("num_violations") == 0)


# Expected-result SQL (DuckDB dialect, over views named after the tables) stating
# what each check returns; tests compare.
SAME_DAY_FLIGHTS_SQL = """
SELECT passenger_id, flight_date, count(*) AS num_flights FROM bookings
GROUP BY passenger_id, flight_date HAVING count(*) > 1
"""

ITINERARY_BREAKS_SQL = """
WITH legs AS (
  SELECT *, lag(dest) OVER w AS previous_dest, row_number() OVER w AS leg_no FROM bookings
  WINDOW w AS (PARTITION BY passenger_id ORDER BY flight_date ASC NULLS FIRST,
               flight_id ASC NULLS FIRST, origin ASC NULLS FIRST, dest ASC NULLS FIRST)
)
SELECT passenger_id, flight_id, origin, dest, flight_date, previous_dest FROM legs
WHERE leg_no > 1 AND origin IS DISTINCT FROM previous_dest
"""

NULL_COUNTS_SQL = """
SELECT 'passenger_id' AS column_name, count(*) - count(passenger_id) AS num_nulls FROM bookings
UNION ALL SELECT 'flight_id', count(*) - count(flight_id) FROM bookings
UNION ALL SELECT 'origin', count(*) - count(origin) FROM bookings
UNION ALL SELECT 'dest', count(*) - count(dest) FROM bookings
UNION ALL SELECT 'flight_date', count(*) - count(flight_date) FROM bookings
"""

NULL_PASSENGER_IDS_SQL = """
SELECT * FROM travellers WHERE passenger_id IS NULL
"""

ORPHAN_BOOKINGS_SQL = """
SELECT * FROM bookings b WHERE b.passenger_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM travellers t WHERE t.passenger_id = b.passenger_id)
"""

DUPLICATE_BOOKINGS_SQL = """
SELECT passenger_id, flight_id, origin, dest, flight_date, count(*) AS copies FROM bookings
GROUP BY ALL HAVING count(*) > 1
"""

FLIGHT_ID_CONFLICTS_SQL = """
SELECT flight_id, count(DISTINCT flight_date) AS num_dates, count(DISTINCT origin) AS num_origins,
       count(DISTINCT dest) AS num_dests
FROM bookings WHERE flight_id IS NOT NULL GROUP BY flight_id
HAVING count(DISTINCT flight_date) > 1 OR count(DISTINCT origin) > 1 OR count(DISTINCT dest) > 1
"""

DUPLICATE_TRAVELLER_IDS_SQL = """
SELECT passenger_id, count(*) AS num_rows,
       count(DISTINCT {'f': first_name, 'l': last_name}) AS num_versions
FROM travellers WHERE passenger_id IS NOT NULL GROUP BY passenger_id HAVING count(*) > 1
"""

CLEAN_BOOKINGS_SQL = """
SELECT DISTINCT * FROM bookings WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
AND origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
"""

QUALITY_SUMMARY_SQL = f"""
WITH counts AS (
  SELECT 'same_day_flights' AS "check", (SELECT count(*) FROM ({SAME_DAY_FLIGHTS_SQL})) AS n
  UNION ALL SELECT 'itinerary_breaks', (SELECT count(*) FROM ({ITINERARY_BREAKS_SQL}))
  UNION ALL SELECT 'bookings_nulls', (SELECT sum(num_nulls) FROM ({NULL_COUNTS_SQL}))
  UNION ALL SELECT 'null_passenger_ids', (SELECT count(*) FROM ({NULL_PASSENGER_IDS_SQL}))
  UNION ALL SELECT 'orphan_bookings', (SELECT count(*) FROM ({ORPHAN_BOOKINGS_SQL}))
)
SELECT "check", CAST(n AS BIGINT) AS num_violations, n = 0 AS passed FROM counts
"""


def mended_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with standard country codes and one route and date per flight.

    Countries lose blanks and tabs around them and A-Z become a-z.  A flight's
    origin, dest and date are the most frequent known values among its rows;
    ties go to the earliest date or lowest text.  Rows without a flight id keep
    their own values.  A flight with very many rows is counted by partial
    aggregates and its values are joined back.
    """
    ascii_lower = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    standard = lambda c: F.nullif(ascii_lower(F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")), F.lit(""))
    rows = bookings.select("passenger_id", "flight_id", standard("origin").alias("origin"), standard("dest").alias("dest"),
                           "flight_date")
    texts = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                      for c in ("origin", "dest", "flight_date")])
    counts = rows.where("flight_id IS NOT NULL").select("flight_id", F.inline(texts)).where("value IS NOT NULL").groupBy(
        "flight_id", "field", "value").agg(F.count(F.lit(1)).alias("n"))

    def usual(field: str):
        best = F.min(F.when(F.col("field") == field, F.struct(-F.col("n"), "value")))
        return best["value"].alias(f"_{field}")

    flights = counts.groupBy("flight_id").agg(usual("origin"), usual("dest"), usual("flight_date"))
    pick = lambda c, kind: F.when(F.col("flight_id").isNull(), F.col(c)).otherwise(F.col(f"_{c}").cast(kind)).alias(c)
    return rows.join(flights, "flight_id", "left").select(
        "passenger_id", "flight_id", pick("origin", "string"), pick("dest", "string"), pick("flight_date", "date"))


MENDED_BOOKINGS_SQL = """
WITH rows AS (
  SELECT passenger_id, flight_id, flight_date,
         nullif(translate(trim(origin, ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS origin,
         nullif(translate(trim(dest, ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS dest
  FROM bookings),
o AS (SELECT flight_id, origin FROM rows WHERE origin IS NOT NULL GROUP BY flight_id, origin
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, origin) = 1),
d AS (SELECT flight_id, dest FROM rows WHERE dest IS NOT NULL GROUP BY flight_id, dest
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, dest) = 1),
t AS (SELECT flight_id, flight_date FROM rows WHERE flight_date IS NOT NULL GROUP BY flight_id, flight_date
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, flight_date) = 1)
SELECT r.passenger_id, r.flight_id,
       CASE WHEN r.flight_id IS NULL THEN r.origin ELSE o.origin END AS origin,
       CASE WHEN r.flight_id IS NULL THEN r.dest ELSE d.dest END AS dest,
       CASE WHEN r.flight_id IS NULL THEN r.flight_date ELSE t.flight_date END AS flight_date
FROM rows r LEFT JOIN o ON r.flight_id = o.flight_id LEFT JOIN d ON r.flight_id = d.flight_id
LEFT JOIN t ON r.flight_id = t.flight_id
"""
