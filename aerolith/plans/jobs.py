"""Ready-to-run jobs, one per analysis, each taking ``(spark, tables_folder)``.

``tables_folder`` holds ``bookings.parquet``, ``travellers.parquet`` and
``flight_csv_lines.parquet``.  Each job reads what it needs with explicit
schemas, applies the operator with the standard parameters and returns the
result as a DataFrame (lazily, except for jobs whose point is to write
files: those write below the session's checkpoint folder and return what
they wrote, read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators import (
    approx, cotravel, cube, graph, itinerary, merge, model, patterns, people, profile, quality, spread, stays, traffic,
)
from aerolith.plans import report as report_job
from aerolith.session import work_folder
from aerolith.sources import feed, files
from aerolith.sources.tables import (
    BOOKINGS_SCHEMA,
    TRAVELLERS_SCHEMA,
    read_bookings,
    read_feed_lines,
    read_travellers,
)
from aerolith.streaming import file_alarms, replay

# Standard parameters of the travel questions.
TOP_N = 100
COUNTRY = "uk"
MIN_FLIGHTS = 3
RANGE_START = "2017-01-01"
RANGE_END = "2017-03-01"
LEADERBOARD_SIZE = 20
COUNTRIES = ("uk", "fr", "us")
STAY_DAYS = 30
JOURNEY_START = "2017-01-01"
OUTBREAK_COUNTRY = "cn"
REPLAY_STEPS = 4


# --- traffic -----------------------------------------------------------------

def flights_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights per calendar month (years merged)."""
    return traffic.flights_per_month(read_bookings(spark, folder))


def flights_per_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights per (year, month)."""
    return traffic.flights_per_year_month(read_bookings(spark, folder))


def unique_flights(spark: SparkSession, folder: str) -> DataFrame:
    """One representative booking per flight."""
    return traffic.unique_flights(read_bookings(spark, folder))


def bookings_per_passenger(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per passenger id."""
    return traffic.bookings_per_passenger(read_bookings(spark, folder))


def frequent_flyers(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 passengers with the most bookings, with names."""
    return traffic.frequent_flyers(read_bookings(spark, folder), read_travellers(spark, folder), TOP_N)


def busiest_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 flights with the most distinct passengers."""
    return traffic.busiest_flights(read_bookings(spark, folder), LEADERBOARD_SIZE)


def passengers_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and distinct passengers per flight."""
    return traffic.passengers_per_flight(read_bookings(spark, folder))


def country_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and flights per (origin, dest)."""
    return traffic.country_flows(read_bookings(spark, folder))


def monthly_active_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers and bookings per (year, month)."""
    return traffic.monthly_active_travellers(read_bookings(spark, folder))


def route_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and flights per route and calendar month."""
    return traffic.route_seasonality(read_bookings(spark, folder))


def flights_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings from 2017-01-01 to 2017-03-01 inclusive."""
    return traffic.flights_in_range(read_bookings(spark, folder), RANGE_START, RANGE_END)


def bookings_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every booking with the passenger's names."""
    return traffic.bookings_with_names(read_bookings(spark, folder), read_travellers(spark, folder))


def traveller_master(spark: SparkSession, folder: str) -> DataFrame:
    """One record per passenger id."""
    return traffic.traveller_master(read_travellers(spark, folder))


def travellers_without_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Listed passengers who never booked."""
    return traffic.travellers_without_bookings(read_travellers(spark, folder), read_bookings(spark, folder))


# --- itineraries ---------------------------------------------------------------

def country_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's sequence of countries."""
    return itinerary.country_stops(read_bookings(spark, folder))


def away_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches between visits to the UK ('uk')."""
    return itinerary.away_runs(read_bookings(spark, folder), COUNTRY)


def longest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of stops outside 'uk' per passenger."""
    return itinerary.longest_run(read_bookings(spark, folder), COUNTRY)


def longest_run_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Most distinct countries in one stretch outside 'uk'."""
    return itinerary.longest_run_distinct(read_bookings(spark, folder), COUNTRY)


def longest_run_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Longest runs outside 'uk', 'fr' and 'us' in one scan."""
    return itinerary.longest_run_multi(read_bookings(spark, folder), COUNTRIES)


def longest_run_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 passengers with the longest runs outside 'uk'."""
    runs = itinerary.longest_run(read_bookings(spark, folder), COUNTRY)
    return cotravel.leaderboard(runs, "longest_run", ["passenger_id"], LEADERBOARD_SIZE)


def itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's ordered legs."""
    return itinerary.itineraries(read_bookings(spark, folder))


def running_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """For every booking, the legs up to and including its day."""
    return itinerary.running_itineraries(read_bookings(spark, folder))


def flight_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of each booking's date per passenger."""
    return itinerary.flight_rank(read_bookings(spark, folder))


def longest_run_from_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run outside 'uk' from built itinerary arrays."""
    paths = itinerary.itineraries(read_bookings(spark, folder))
    return itinerary.longest_run_from_paths(paths, COUNTRY)


# --- co-travel -----------------------------------------------------------------

def passenger_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of booking rows on one flight."""
    return cotravel.passenger_pairs(read_bookings(spark, folder))


def shared_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-flight occurrences per pair."""
    return cotravel.shared_flight_counts(read_bookings(spark, folder))


def shared_flight_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Dated shared flights per pair with first and last date."""
    return cotravel.shared_flight_spans(read_bookings(spark, folder))


def flown_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with at least 3 shared flights."""
    return cotravel.flown_together(read_bookings(spark, folder), MIN_FLIGHTS)


def flown_together_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with at least 3 shared flights from 2017-01-01 to 2017-03-01."""
    return cotravel.flown_together_in_range(read_bookings(spark, folder), MIN_FLIGHTS, RANGE_START, RANGE_END)


def flown_together_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 pairs with the most shared flights."""
    pairs = cotravel.flown_together(read_bookings(spark, folder), MIN_FLIGHTS)
    return cotravel.leaderboard(pairs, "flights_together", ["passenger_1_id", "passenger_2_id"], LEADERBOARD_SIZE)


def flown_together_in_range_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 pairs with the most shared flights within the date range."""
    def top(pairs: DataFrame) -> DataFrame:
        return cotravel.leaderboard(pairs, "flights_together", ["passenger_1_id", "passenger_2_id"], LEADERBOARD_SIZE)

    return top(cotravel.flown_together_in_range(read_bookings(spark, folder), MIN_FLIGHTS, RANGE_START, RANGE_END, keep=top))


def flown_together_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent pairs with both passengers' names."""
    pairs = cotravel.flown_together(read_bookings(spark, folder), MIN_FLIGHTS)
    return cotravel.with_pair_names(pairs, read_travellers(spark, folder))


def pair_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct months in which each frequent pair flew together."""
    return cotravel.pair_stability(read_bookings(spark, folder), MIN_FLIGHTS)


def cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse upper triangle of the co-occurrence matrix."""
    return cotravel.cooccurrence(read_bookings(spark, folder))


def cotravel_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Companions and strongest tie per frequent co-traveller."""
    return cotravel.cotravel_degree(cotravel.flown_together(read_bookings(spark, folder), MIN_FLIGHTS))


def traveller_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with at least 3 shared flights and Jaccard >= 0.5."""
    return cotravel.traveller_similarity(read_bookings(spark, folder), 3, 0.5)


# --- data quality ----------------------------------------------------------------

def same_day_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers with several bookings on one day."""
    return quality.same_day_flights(read_bookings(spark, folder))


def itinerary_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Legs not departing from the previous arrival."""
    return quality.itinerary_breaks(read_bookings(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per bookings column."""
    return quality.null_counts(read_bookings(spark, folder))


def null_passenger_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger records without an id."""
    return quality.null_passenger_ids(read_travellers(spark, folder))


def orphan_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings of passengers missing from the list."""
    return quality.orphan_bookings(read_bookings(spark, folder), read_travellers(spark, folder))


def duplicate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows loaded more than once."""
    return quality.duplicate_bookings(read_bookings(spark, folder))


def flight_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flight ids with several dates or routes."""
    return quality.flight_id_conflicts(read_bookings(spark, folder))


def duplicate_traveller_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger ids listed more than once."""
    return quality.duplicate_traveller_ids(read_travellers(spark, folder))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every check as a count and a pass flag."""
    return quality.quality_summary(read_bookings(spark, folder), read_travellers(spark, folder))


def clean_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Write complete, de-duplicated bookings and a quarantine of rows with
    nulls; return the cleaned table read back."""
    clean, quarantine = quality.split_complete(read_bookings(spark, folder))
    out = work_folder(spark, "clean_bookings")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(BOOKINGS_SCHEMA).parquet(f"{out}/clean")


def mended_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Write bookings with standard countries and one route and date per flight;
    return the table read back."""
    out = work_folder(spark, "mended_bookings")
    quality.mended_bookings(read_bookings(spark, folder)).write.parquet(out)
    return spark.read.schema(BOOKINGS_SCHEMA).parquet(out)


def ordered_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Every booking as a numbered leg with its run outside the country."""
    return itinerary.ordered_legs(read_bookings(spark, folder), COUNTRY)


def days_in_country(spark: SparkSession, folder: str) -> DataFrame:
    """Days per passenger and country."""
    return itinerary.days_in_country(read_bookings(spark, folder))


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of passengers with at least 30 common days in a country."""
    return stays.overlapping_stays(read_bookings(spark, folder), STAY_DAYS)


# --- files -------------------------------------------------------------------------

def csv_bookings_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the landed booking files, bound by header names; the lines
    that don't fit are written to a quarantine table."""
    lines = read_feed_lines(spark, folder)
    feed.bad_lines(lines).write.parquet(work_folder(spark, "quarantined_lines"))
    return feed.scan_bookings(lines)


def csv_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines the scan rejects, with a reason."""
    return feed.bad_lines(read_feed_lines(spark, folder))


def feed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per delivery of a landed file."""
    return feed.deliveries(read_feed_lines(spark, folder))


def feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries by the days between their flight day and their landing."""
    return feed.feed_latency(read_feed_lines(spark, folder))


def csv_report_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the passenger list as one CSV file twice (the second replacing
    the first) and read it back."""
    out = work_folder(spark, "csv_report_write")
    travellers = read_travellers(spark, folder)
    for _ in range(2):
        files.write_csv(travellers, out, single_file=True)
    return files.read_csv(spark, out, TRAVELLERS_SCHEMA)


def bookings_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store bookings partitioned by flight year and month; read them back."""
    out = work_folder(spark, "bookings_by_month")
    files.write_partitioned_by_month(read_bookings(spark, folder), out)
    return files.read_month_partitions(spark, out, BOOKINGS_SCHEMA)


def travel_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five travel reports written as CSV folders; one count row each."""
    out = work_folder(spark, "travel_report")
    return report_job.run_travel_report(
        spark,
        f"{folder.rstrip('/')}/bookings.parquet",
        f"{folder.rstrip('/')}/travellers.parquet",
        out,
    )


# --- summaries, groups and models ---------------------------------------------------

def traveller_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per booking passenger."""
    return profile.traveller_profile(read_bookings(spark, folder), read_travellers(spark, folder), COUNTRY)


def country_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stops and distinct passengers per country."""
    return profile.country_visits(read_bookings(spark, folder))


def cotravel_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the frequent co-travel graph."""
    return graph.travel_groups(cotravel.flown_together(read_bookings(spark, folder), MIN_FLIGHTS))


def flight_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers of each flight, grouped with the companions they often fly with."""
    bookings = read_bookings(spark, folder)
    return graph.flight_parties(bookings, cotravel.flown_together(bookings, MIN_FLIGHTS))


def next_country_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted next destination for each traveller's held-out last leg."""
    return model.next_country_model(read_bookings(spark, folder))


# --- approximate answers -------------------------------------------------------------

def approx_monthly_active_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct passengers per (year, month)."""
    return approx.approx_monthly_active_travellers(read_bookings(spark, folder))


def approx_bookings_per_passenger_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of bookings per passenger."""
    return approx.approx_bookings_per_passenger_quantiles(read_bookings(spark, folder))


def approx_frequent_flyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 100 heaviest bookers."""
    return approx.approx_frequent_flyers(read_bookings(spark, folder), TOP_N)


def approx_cotravel_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of pairs with at least 3 shared flights."""
    return approx.approx_cotravel_pair_count(read_bookings(spark, folder), MIN_FLIGHTS)


def approx_similar_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Strongly overlapping pairs found with MinHash LSH."""
    return approx.approx_similar_travellers(read_bookings(spark, folder))


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic totals by every combination of route, year and month.

    Partial results are stored for all bookings before the latest month, and then
    for that month alone; the totals come from what is stored."""
    bookings = read_bookings(spark, folder)
    latest = bookings.agg(F.trunc(F.max("flight_date"), "month")).first()[0]
    day, latest = F.col("flight_date"), F.lit(latest)
    out = work_folder(spark, "traffic_partials")
    for month in (bookings.where(day.isNull() | (day < latest)), bookings.where(day >= latest)):
        partials = cube.traffic_partials(month)
        partials.write.mode("append").parquet(out)
    return cube.traffic_cube(spark.read.schema(partials.schema).parquet(out))


# --- merging landed files --------------------------------------------------------------

def _landed_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return feed.first_delivery_bookings(read_feed_lines(spark, folder))


def feed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose route or date the landed files report differently."""
    return merge.feed_corrections(read_bookings(spark, folder), _landed_bookings(spark, folder))


def booking_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed files into bookings (latest delivery wins); write the
    merged table and the quarantine; return the merged table read back."""
    merged, quarantine = merge.upsert_bookings(read_bookings(spark, folder), _landed_bookings(spark, folder))
    out = work_folder(spark, "booking_upsert")
    merged.write.mode("overwrite").parquet(f"{out}/bookings")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(BOOKINGS_SCHEMA).parquet(f"{out}/bookings")


def refreshed_travel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed files into bookings, then rebuild the five reports."""
    merged, quarantine = merge.upsert_bookings(read_bookings(spark, folder), _landed_bookings(spark, folder))
    out = work_folder(spark, "refreshed_travel_report")
    merged.write.mode("overwrite").parquet(f"{out}/bookings")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    bookings = spark.read.schema(BOOKINGS_SCHEMA).parquet(f"{out}/bookings")
    reports = report_job.travel_reports(bookings, read_travellers(spark, folder))
    return report_job.write_reports(spark, reports, f"{out}/reports")


def booking_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each booking with its times; return the table read back."""
    out = work_folder(spark, "booking_history")
    history = merge.booking_history(read_bookings(spark, folder), _landed_bookings(spark, folder))
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def feed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the change log of the landed files; return it read back."""
    out = work_folder(spark, "feed_changes")
    changes = merge.feed_changes(read_bookings(spark, folder), _landed_bookings(spark, folder))
    changes.write.parquet(out)
    return spark.read.schema(changes.schema).parquet(out)


# --- people and how they meet ---------------------------------------------------------------

def traveller_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of those who first flew in a month, how many flew again in each later month."""
    return traffic.traveller_retention(read_bookings(spark, folder))


def stay_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Most days of any 180 that each passenger spent in a country; over the limit beyond 90."""
    return stays.stay_limits(read_bookings(spark, folder))


def traveller_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on the passenger list whose names differ by one typing error at most."""
    return people.traveller_matches(read_travellers(spark, folder))


def companion_circles(spark: SparkSession, folder: str) -> DataFrame:
    """How many companions of each frequent co-traveller also fly with each other."""
    return graph.companion_circles(cotravel.flown_together(read_bookings(spark, folder), MIN_FLIGHTS))


def earliest_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest day on which each country can be reached from each other one."""
    return spread.earliest_arrival(read_bookings(spark, folder), JOURNEY_START)


def exposure_tracing(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone whom an infection from one country could have reached through shared flights."""
    return spread.exposure_tracing(read_bookings(spark, folder), OUTBREAK_COUNTRY, RANGE_START, RANGE_END)


def itinerary_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of countries that at least one in twenty passengers visited in that order."""
    return patterns.itinerary_patterns(read_bookings(spark, folder))


# --- replayed landings -------------------------------------------------------------------

def feed_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the landed lines as a stream in landing order; return what it served."""
    served, checkpoint = work_folder(spark, "replayed_lines"), work_folder(spark, "replay_checkpoint")
    replay.replay_to(read_feed_lines(spark, folder), REPLAY_STEPS, lambda lines: lines.writeStream.format("parquet").option(
        "path", served).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.schema(replay.REPLAYED_SCHEMA).parquet(served)


def missing_file_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Flight days whose booking file was overdue by 3 days as the files landed."""
    log, checkpoint = work_folder(spark, "alarm_log"), work_folder(spark, "alarm_checkpoint")
    replay.replay_to(read_feed_lines(spark, folder), REPLAY_STEPS, lambda lines: file_alarms.start_alarms(lines, log, checkpoint))
    return file_alarms.alarms(spark.read.schema(file_alarms.EVENTS).parquet(log))
