"""Streaming ingest of landed booking files, with reports kept current.

Landed files arrive in a landing folder as Parquet files of raw lines
(``file_name, line_no, line, landed_at``), each delivery whole inside one
file, in landing order.  ``start_ingest`` reads the folder with Structured
Streaming; the file source and its checkpoint assign every landed file to
exactly one micro-batch id, also across stops and restarts.

Each micro-batch writes its results into folders keyed by its batch id
(``<store>/<table>/batch_id=<id>``), each write replacing that folder, so a
batch that is replayed after a failure overwrites its own output instead of
adding to it.  A commit marker written last makes the batch visible to
readers.  Per batch:

* ``bookings``: typed rows of the earliest delivery of each file (a file
  already seen in an earlier batch, or a later delivery in the same batch,
  adds nothing);
* ``quarantine``: rejected lines, with a reason;
* ``deliveries``: one audit row per delivery, numbered after the file's
  deliveries in earlier batches;
* report deltas: earliest date per flight, bookings per passenger, and pair
  occurrences added by the batch's bookings (including pairs with earlier
  bookings of the same flights).

Reports combine the committed deltas when read: ``min`` of dates, sums of
counts and of pair occurrences.  Longest runs depend on the order of all legs,
so they are computed from the committed bookings when they are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolith.operators import cotravel, itinerary, traffic
from aerolith.sources import feed
from aerolith.sources.tables import BOOKINGS_SCHEMA, FEED_LINES_SCHEMA

# Columns of each table.  Readers state them, because a batch that was stopped
# can leave a folder without any data file from which they could be inferred.
_KEYS = "file_name string, landed_at timestamp"
TABLES = {
    "bookings": f"{_KEYS}, line_no int, passenger_id long, flight_id long, origin string, dest string, flight_date date",
    "quarantine": f"{_KEYS}, line_no int, line string, reason string",
    "deliveries": f"{_KEYS}, delivery_no int, num_lines long, num_valid long, num_rejected long",
    "flight_dates": "flight_id long, flight_date date",
    "passenger_counts": "passenger_id long, num_flights long",
    "pair_deltas": "passenger_1_id long, passenger_2_id long, n long",
    "commits": "committed_batch long",
}


def _part(store: str, table: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/{table}/batch_id={batch_id}"


def _read_table(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    path = f"{store.rstrip('/')}/{table}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.listStatus(hpath):
        return None
    return spark.read.schema(f"{TABLES[table]}, batch_id long").option("basePath", path).parquet(path)


def committed(spark: SparkSession, store: str, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of ``table`` from committed batches (optionally only those before
    batch ``before``), with their ``batch_id``."""
    df = _read_table(spark, store, table)
    commits = _read_table(spark, store, "commits")
    if df is None or commits is None:
        return None
    ids = commits.select("batch_id").distinct()
    if before is not None:
        df = df.where(F.col("batch_id") < before)
        ids = ids.where(F.col("batch_id") < before)
    return df.join(ids, "batch_id", "left_semi")


def process_batch(spark: SparkSession, store: str, lines: DataFrame, batch_id: int) -> None:
    """Everything one micro-batch writes; safe to run again with the same id."""
    lines = feed.distinct_lines(lines).persist()
    parsed = feed.parse_lines(lines).persist()
    earlier = committed(spark, store, "deliveries", before=batch_id)

    # Delivery audit, numbered after the file's deliveries in earlier batches.
    audit = feed.audit_deliveries(parsed)
    if earlier is not None:
        prior = earlier.groupBy("file_name").agg(F.count(F.lit(1)).alias("_prior"))
        audit = audit.join(prior, "file_name", "left").withColumn(
            "delivery_no", (F.col("delivery_no") + F.coalesce("_prior", F.lit(0))).cast("int")
        ).drop("_prior")
    audit = audit.select("file_name", "landed_at", "delivery_no", "num_lines", "num_valid", "num_rejected")

    # Rows of first deliveries only: earliest in this batch, and file unseen before.
    firsts = audit.where(F.col("delivery_no") == 1).select("file_name", "landed_at")
    rows = parsed.where((F.col("_kind") == "data") & F.col("_valid")).select(*feed.SCAN_COLUMNS)
    rows = rows.join(firsts, feed.DELIVERY, "left_semi")

    audit.write.mode("overwrite").parquet(_part(store, "deliveries", batch_id))
    rows.write.mode("overwrite").parquet(_part(store, "bookings", batch_id))
    parsed.where(~F.col("_valid")).select(*feed.BAD_LINE_COLUMNS).write.mode("overwrite").parquet(
        _part(store, "quarantine", batch_id)
    )
    new = spark.read.schema(TABLES["bookings"]).parquet(_part(store, "bookings", batch_id)).select(*BOOKINGS_SCHEMA.names)

    traffic.flight_dates(new).write.mode("overwrite").parquet(_part(store, "flight_dates", batch_id))
    traffic.bookings_per_passenger(new).write.mode("overwrite").parquet(
        _part(store, "passenger_counts", batch_id)
    )

    old_all = committed(spark, store, "bookings", before=batch_id)
    old_all = old_all.select(*BOOKINGS_SCHEMA.names) if old_all is not None else new.limit(0)
    touched_flights = new.where(F.col("flight_id").isNotNull()).select("flight_id").distinct()
    old = old_all.join(touched_flights, "flight_id", "left_semi")
    cotravel.added_pair_counts(old, new).write.mode("overwrite").parquet(_part(store, "pair_deltas", batch_id))

    spark.createDataFrame([(batch_id,)], "committed_batch long").write.mode("overwrite").parquet(
        _part(store, "commits", batch_id)
    )
    parsed.unpersist()
    lines.unpersist()


def start_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes what has
    landed and stops, which is how a scheduled job resumes after a stop."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: process_batch(spark, store, df, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- reports over the committed batches ----------------------------------------------

def _so_far(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Committed rows of ``table``; none if no file has landed yet."""
    df = committed(spark, store, table)
    return spark.createDataFrame([], f"{TABLES[table]}, batch_id long") if df is None else df


def ingested_bookings(spark: SparkSession, store: str) -> DataFrame:
    """Typed rows of the earliest delivery of every file read so far."""
    df = _so_far(spark, store, "bookings")
    return df.select(*feed.SCAN_COLUMNS)


def delivery_audit(spark: SparkSession, store: str) -> DataFrame:
    """One row per delivery read so far."""
    return _so_far(spark, store, "deliveries").drop("batch_id")


def flights_per_month(spark: SparkSession, store: str) -> DataFrame:
    """Distinct flights per month over everything ingested so far."""
    dates = _so_far(spark, store, "flight_dates")
    flights = dates.groupBy("flight_id").agg(F.min("flight_date").alias("flight_date"))
    return (
        flights.groupBy(F.month("flight_date").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("num_flights"))
    )


def frequent_flyers(spark: SparkSession, store: str, travellers: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` passengers by bookings ingested so far, with names."""
    counts = (
        _so_far(spark, store, "passenger_counts")
        .groupBy("passenger_id")
        .agg(F.sum("num_flights").alias("num_flights"))
    )
    top = traffic.top_passengers(counts, n)
    return traffic.attach_names(top, travellers).select(
        "passenger_id", "num_flights", "first_name", "last_name"
    )


def flown_together(spark: SparkSession, store: str, min_flights: int = 3) -> DataFrame:
    """Pairs with at least ``min_flights`` occurrences over everything ingested."""
    totals = (
        _so_far(spark, store, "pair_deltas")
        .groupBy("passenger_1_id", "passenger_2_id")
        .agg(F.sum("n").alias("flights_together"))
    )
    return totals.where(F.col("flights_together") >= min_flights)


def longest_run(spark: SparkSession, store: str, country: str = "uk") -> DataFrame:
    """Each passenger's longest run outside ``country`` over everything ingested."""
    return itinerary.longest_run(ingested_bookings(spark, store), country)
