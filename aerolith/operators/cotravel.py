"""Co-travel operators: passenger pairs on shared flights and their counts.

Pairs are built in three steps, each sized for skewed data:

1. bookings collapse to one row per ``(flight, passenger[, date])`` with a
   multiplicity ``m`` (a partial aggregate, so a seat block of identical rows
   costs one row);
2. members of a flight meet in a join on the flight, with one shuffle.  Flights
   with more than ``cell`` rows are looked for first.  If there are any, each
   gets a grid size ``g = ceil(rows / cell)``; the ``a`` side of the flight is
   hashed into ``g`` rows of the grid and replicated over its ``g`` columns, the
   ``b`` side the other way round.  Joining on ``(flight, row, column)`` yields
   every pair exactly once, and no task compares much more than ``cell x cell``
   passengers however full the flight is;
3. pairs ``a < b`` aggregate with ``m_a * m_b`` occurrences each, so repeated
   rows count again exactly as if every row had been paired.

There are many more pairs than bookings, so pairs are not shuffled to be counted.
``counted_pairs`` puts the passengers into groups, and a task gets all seats of two
groups: whatever two of their passengers share is there, and their count is final.
What is shuffled are the seats, once for each group.

The fuller the flights, the more pairs meet only once.  Where pairs need several
shared flights, those are never formed: ``frequent_pairs`` looks for passengers who
share two flights, among the flights that each of them takes.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.columns import in_date_range
from aerolith.session import written

# Passengers per grid cell side: a task compares about CELL * CELL pairs at most.
DEFAULT_CELL = 2048
# Full flights whose grid sizes are broadcast; more of them are joined by a shuffle.
BROADCAST_FLIGHTS = 100_000
# Pairs that one task counts, and bookings in a group of passengers, about.
PAIRS_IN_TASK = 500_000_000
BOOKINGS_IN_TASK = 8_000_000
# Meetings that a task looks at together.
MEETINGS_AT_ONCE = 1 << 20
# Flights of a passenger up to which each two of them are looked at together.
MOST_FLIGHTS = 200
# Pairs of a seat and a later flight that one task compares, about.
TWO_FLIGHTS_IN_TASK = 3_000_000
# Bookings that one task lists by passenger, about, and those from which on an account is dealt to several.
BOOKINGS_LISTED_IN_TASK = 1_000_000
LARGE_ACCOUNT = 100_000
# Seats that a task deals out together.
SEATS_AT_ONCE = 1 << 20
# Passengers of a flight whose later flights one task compares.
FULL_FLIGHT = 200_000
# Most seats or passengers that are broadcast.
BROADCAST_ROWS = 1_000_000


def _usable(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull())


def flight_members(bookings: DataFrame, with_date: bool = False) -> DataFrame:
    """``flight_id, passenger_id[, flight_date], m``: rows per member (and date)."""
    keys = ["flight_id", "passenger_id"] + (["flight_date"] if with_date else [])
    return _usable(bookings).groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))


def _parts(bookings: DataFrame, key: str, most: int) -> DataFrame | None:
    """``key, _g``: in how many parts of about ``most`` rows to cut each key with more
    rows than that; None if there is no such key."""
    sizes = _usable(bookings).groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(most)).cast("int").alias("_g"))
    full = sizes.where(F.col("_g") > 1)
    few = full.limit(BROADCAST_FLIGHTS + 1).toArrow()
    if few.num_rows > BROADCAST_FLIGHTS:
        return full
    return F.broadcast(bookings.sparkSession.createDataFrame(few)) if few.num_rows else None


def full_flights(bookings: DataFrame, cell: int = DEFAULT_CELL) -> DataFrame | None:
    """``flight_id, _g``: grid size of each flight with more than ``cell`` rows;
    None if no flight is that full."""
    return _parts(bookings, "flight_id", cell)


def _on_grid(members: DataFrame, full: DataFrame, own: str, spread: str) -> DataFrame:
    """Members with their ``own`` grid line, replicated over all lines ``spread``."""
    size = F.coalesce("_g", F.lit(1))
    return members.join(full, "flight_id", "left").withColumns({
        own: F.pmod(F.xxhash64("passenger_id"), size).cast("int"),
        spread: F.explode(F.sequence(F.lit(0), size - 1)),
    }).drop("_g")


def pair_members(left: DataFrame, right: DataFrame, full: DataFrame | None) -> DataFrame:
    """Join members of the same flight into pairs ``a < b``.

    ``left`` must hold one row per ``(flight_id, passenger_id)``; ``right`` may
    hold several (for instance one per date).  ``full`` comes from
    ``full_flights`` over the same bookings.  Columns other than flight_id are
    returned with ``a_`` and ``b_`` prefixes.
    """
    keys = ["flight_id"]
    a_columns, b_columns = left.columns[1:], right.columns[1:]
    if full is not None:
        keys += ["_row", "_col"]
        left, right = _on_grid(left, full, "_row", "_col"), _on_grid(right, full, "_col", "_row")
    a = left.select(*keys, *[F.col(c).alias(f"a_{c}") for c in a_columns])
    b = right.select(*[F.col(k).alias(f"_b{k}") for k in keys], *[F.col(c).alias(f"b_{c}") for c in b_columns])
    cond = F.col("a_passenger_id") < F.col("b_passenger_id")
    for k in keys:
        cond = (F.col(k) == F.col(f"_b{k}")) & cond
    return a.join(b, cond).drop("_row", "_col", *[f"_b{k}" for k in keys])


def pair_occurrences(bookings: DataFrame, with_date: bool = False, cell: int = DEFAULT_CELL) -> DataFrame:
    """One row per (flight, a, b[, b's date]) with ``n`` = m_a * m_b occurrences."""
    left = flight_members(bookings)
    right = flight_members(bookings, with_date) if with_date else left
    cols = [
        "flight_id",
        F.col("a_passenger_id").alias("passenger_1_id"),
        F.col("b_passenger_id").alias("passenger_2_id"),
        (F.col("a_m") * F.col("b_m")).alias("n"),
    ]
    if with_date:
        cols.append(F.col("b_flight_date").alias("flight_date"))
    return pair_members(left, right, full_flights(bookings, cell)).select(*cols)


def _passenger_groups(bookings: DataFrame) -> int:
    """Into how many groups passengers are put so that two of them fit one task."""
    rows = _usable(bookings).groupBy("flight_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    seats, pairs = rows.agg(F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()
    tasks = max((pairs or 0) / PAIRS_IN_TASK, bookings.sparkSession.sparkContext.defaultParallelism)
    return max(math.ceil((seats or 0) / BOOKINGS_IN_TASK), math.ceil(math.sqrt(2 * tasks)))


def counted_pairs(members: DataFrame, bookings: DataFrame, cell: int = DEFAULT_CELL) -> DataFrame:
    """``passenger_1_id, passenger_2_id, n``: occurrences of all pairs ``a < b`` on the same flight.

    ``members`` holds ``flight_id, passenger_id, m`` of ``bookings``.  It may have a
    ``flight_date`` too: then ``n`` counts the occurrences where b's is known, and
    ``first_date`` and ``last_date`` are the first and last of b's.

    Each flight's members of one group travel as lists of about ``cell`` passengers.
    """
    dated, groups, full = "flight_date" in members.columns, _passenger_groups(bookings), full_flights(bookings, cell)
    seats, lists = members.repartition("flight_id"), ["flight_id", "group", "m"] + (["flight_date"] if dated else [])
    if full is not None:
        seats, lists = seats.join(full, "flight_id", "left").withColumn(
            "_piece", F.pmod(F.xxhash64("passenger_id", F.lit(1)), F.coalesce("_g", F.lit(1)))), [*lists, "_piece"]
    seats = seats.withColumn("group", F.pmod(F.xxhash64("passenger_id"), F.lit(groups)).cast("int"))
    aboard = seats.groupBy(*lists).agg(F.collect_list("passenger_id").alias("passengers"))
    # A task for each two groups, and for each group with itself.
    row, col = F.least("group", "_other"), F.greatest("group", "_other")
    side = F.when(row == col, -1).otherwise((F.col("group") == col).cast("int"))
    aboard = aboard.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(
        (col * (col + 1) / 2 + row).cast("int").alias("task"), side.alias("side"), "flight_id", F.col("m").cast("long").alias("m"),
        *(["flight_date"] if dated else []), "passengers")
    return aboard.repartitionById(groups * (groups + 1) // 2, "task").drop("task").mapInArrow(
        _count_meetings, "passenger_1_id long, passenger_2_id long, n long" + (", first_date date, last_date date" if dated else ""))


def _count_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of the pairs between two groups of passengers, or within one."""
    batches = list(batches)
    if not batches:
        return
    lists = pa.Table.from_batches(batches).combine_chunks()
    del batches
    lists = lists.take(pc.sort_indices(lists["flight_id"])).combine_chunks()
    flight, m, side = (lists[c].to_numpy() for c in ("flight_id", "m", "side"))
    dated = "flight_date" in lists.column_names
    days, day = np.zeros(1, "int32"), np.zeros(len(m), "int64")
    if dated:
        # An unknown date comes after all others.
        known = pc.is_valid(lists["flight_date"]).to_numpy()
        days, day = np.unique(pc.fill_null(lists["flight_date"].cast("int32"), 0).to_numpy()[known], return_inverse=True)
        day, at = np.full(len(m), len(days)), day
        day[known] = at
    ids, seat = np.unique(pc.list_flatten(lists["passengers"]).to_numpy(), return_inverse=True)
    size = pc.list_value_length(lists["passengers"]).to_numpy()
    del lists
    row = np.repeat(np.arange(len(m), dtype="int32"), size)
    within = side[0] < 0
    ones, others = (slice(None), slice(None)) if within else (side[row] == 0, side[row] == 1)
    a, a_row, b, b_row = seat[ones], row[ones], seat[others], row[others]
    order = np.argsort(a, kind="stable")
    a, a_row = a[order], a_row[order]
    # b's seats stand by flight: where those on a's flight begin, and their number.
    b_flight = flight[b_row]
    begin = np.searchsorted(b_flight, flight)
    number = (np.searchsorted(b_flight, flight, "right") - begin)[a_row]
    a, a_row, number = a[number > 0], a_row[number > 0], number[number > 0]
    if not len(a):
        return
    b_bits, day_bits = int(len(ids)).bit_length(), int(len(days)).bit_length() if dated else 0
    person = np.cumsum(np.concatenate([[0], a[1:] != a[:-1]]))
    met = np.cumsum(np.bincount(person, number)).astype("int64")
    part = met // min(MEETINGS_AT_ONCE, 1 << max(61 - b_bits - day_bits, 0))
    ends = np.searchsorted(person, np.flatnonzero(np.diff(part, append=part[-1] + 1)), "right")
    for start, end in zip([0, *ends[:-1]], ends):
        n = number[start:end]
        who = np.repeat(np.arange(start, end), n)
        other = np.arange(len(who)) + np.repeat(begin[a_row[start:end]] - np.cumsum(n) + n, n)
        if within:
            later = a[who] < b[other]
            who, other = who[later], other[later]
        x, y = a_row[who], b_row[other]
        times, key = m[x] * m[y], (person[who] - person[start]) << b_bits | b[other]
        pair = key
        if dated:
            on = np.where(a[who] > b[other], day[x], day[y])
            times[on == len(days)] = 0
            key = key << day_bits | on
        key = np.sort(key)
        found = key >> day_bits
        first = np.flatnonzero(np.diff(found, prepend=-1))
        found, last = found[first], np.append(first[1:], len(key)) - 1
        total = last - first + 1
        odd = np.flatnonzero(times != 1)
        np.add.at(total, np.searchsorted(found, pair[odd]), times[odd] - 1)
        one = ids[a[np.searchsorted(person, person[start] + (found >> b_bits))]]
        two = ids[found & ((1 << b_bits) - 1)]
        columns = {"passenger_1_id": np.minimum(one, two), "passenger_2_id": np.maximum(one, two), "n": total}
        if dated:
            unknown = np.flatnonzero(on == len(days))
            np.subtract.at(last, np.searchsorted(found, pair[unknown]), 1)
            none = last < first
            for name, at in (("first_date", first), ("last_date", np.maximum(last, first))):
                at = key[at] & ((1 << day_bits) - 1)
                columns[name] = pa.array(np.append(days, 0).astype("int32")[at], mask=none).cast("date32")
        yield pa.record_batch(columns)


def frequent_pairs(members: DataFrame, least: int, cell: int = FULL_FLIGHT, most: int = MOST_FLIGHTS) -> DataFrame:
    """``passenger_1_id, passenger_2_id, n``: pairs ``a < b`` with at least ``least``
    (2 or more) occurrences on the flights of ``members`` (``flight_id, passenger_id, m``;
    the ``m`` of repeated rows are added up).

    Each seat takes along the flights that its passenger has later in the order of
    ids.  Two passengers aboard who share one of those share two flights; the
    occurrences here and on all later ones are added up at once.  The sum at the first
    flight that they share is their total, so only sums that reach ``least`` move on.
    What is shuffled grows with the bookings, however full the flights are: the bookings
    once, to list each passenger's flights, and then the seats, many in a row.

    Whoever has more than ``most`` flights meets everyone aboard one by one, and a flight
    with more than ``cell`` passengers is dealt to several tasks.
    """
    taken = written(_flights_taken(members, most), "flights_taken")
    seats = taken.select("passenger_id", "busy", F.inline("flights"))
    usual = seats.where(~F.col("busy"))
    found = _two_flights(taken.where(~F.col("busy")), usual, least, cell).unionByName(_one_flight(usual, least))
    found = found.groupBy("passenger_1_id", "passenger_2_id").agg(F.max("n").alias("n"))
    return found.unionByName(_with_busy(seats, least))


def _flights_taken(members: DataFrame, most: int) -> DataFrame:
    """``passenger_id, busy, flights``: each passenger's flights in the order of ids, with ``m``.

    An account with very many rows is dealt to several tasks and has several lists."""
    rows, top = members.agg(F.count(F.lit(1)), F.expr("approx_top_k(passenger_id, 100, 10000)")).first()
    large = F.col("passenger_id").isin([x["item"] for x in top or [] if x["count"] > LARGE_ACCOUNT])
    tasks = max(rows // BOOKINGS_LISTED_IN_TASK + 1, members.sparkSession.sparkContext.defaultParallelism)
    keys = ["passenger_id", "part"]
    seats = members.withColumn("part", F.when(large, F.pmod(F.xxhash64("flight_id"), F.lit(tasks))).otherwise(0)).repartition(tasks, *keys)
    return seats.groupBy(*keys, "flight_id").agg(F.sum("m").cast("long").alias("m")).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("flight_id", "m"))).alias("flights")).select(
        "passenger_id", (large | (F.size("flights") > most)).alias("busy"), "flights")


def _two_flights(taken: DataFrame, usual: DataFrame, least: int, cell: int) -> DataFrame:
    """Occurrences of pairs on a flight and all later ones that they share, at least one."""
    n = F.size("flights").cast("long")
    rows, low, high = taken.agg(F.sum(n * (n - 1) / 2), F.min(F.col("flights")[0]["flight_id"]), F.max(F.element_at("flights", -1)["flight_id"])).first()
    full = usual.groupBy("flight_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(cell)).alias("g")).where(F.col("g") > 1).orderBy("flight_id").toArrow()
    full = full["flight_id"].to_numpy(), full["g"].to_numpy()
    tasks = max(int((rows or 0) // TWO_FLIGHTS_IN_TASK) + 1, usual.sparkSession.sparkContext.defaultParallelism)
    flight = "int" if rows and -2**31 <= low and high < 2**31 else "long"
    return taken.select("passenger_id", F.col("flights.flight_id").alias("flight_id"), F.col("flights.m").alias("m")).mapInArrow(
        lambda batches: _seats_by_task(batches, tasks, *full, "int32" if flight == "int" else "int64"),
        f"task int, flight_id array<{flight}>, part array<int>, side array<int>, passenger_id array<long>, m array<long>,"
        f" number array<int>, later array<{flight}>, later_m array<long>",
    ).repartitionById(tasks, "task").mapInArrow(
        lambda batches: _meeting_again(batches, least), "passenger_1_id long, passenger_2_id long, n long")


def _ranges(start: np.ndarray, number: np.ndarray) -> np.ndarray:
    """``number`` integers from each ``start`` on, one range after the other."""
    return np.arange(number.sum()) + np.repeat(start - np.cumsum(number) + number, number)


def _seats_by_task(
    batches: Iterator[pa.RecordBatch], tasks: int, full: np.ndarray, parts: np.ndarray, flight_type: str
) -> Iterator[pa.RecordBatch]:
    """The seats of many passengers with their later flights, in a row for each task.

    Passengers of a flight in ``full`` fall into groups, as many as ``parts`` says; a part of
    the flight is two groups, or one with itself."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(pc.list_flatten(batch["flight_id"]))
        if size >= SEATS_AT_ONCE:
            yield from _dealt_seats(pa.Table.from_batches(held), tasks, full, parts, flight_type)
            held, size = [], 0
    if size:
        yield from _dealt_seats(pa.Table.from_batches(held), tasks, full, parts, flight_type)


def _dealt_seats(taken: pa.Table, tasks: int, full: np.ndarray, parts: np.ndarray, flight_type: str) -> Iterator[pa.RecordBatch]:
    size = pc.list_value_length(taken["flight_id"]).to_numpy()
    flight, m = (pc.list_flatten(taken[c]).to_numpy() for c in ("flight_id", "m"))
    passenger, end = np.repeat(taken["passenger_id"].to_numpy(), size), np.repeat(np.cumsum(size), size)
    seat = np.flatnonzero(np.arange(len(flight)) + 1 < end)
    part, side = np.zeros(len(seat), "int64"), np.full(len(seat), -1)
    if len(full):
        at = np.minimum(np.searchsorted(full, flight[seat]), len(full) - 1)
        groups = np.where(full[at] == flight[seat], parts[at], 1)
        own = (passenger[seat].astype("uint64") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype("int64") % groups
        other = _ranges(np.zeros(len(seat), "int64"), groups)
        seat, own, groups = (np.repeat(x, groups) for x in (seat, own, groups))
        part = np.minimum(own, other) * groups + np.maximum(own, other)
        side = np.where(own == other, -1, own < other)
    task = ((flight[seat] * 1_000_003 + part).astype("uint64") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype("int64") % tasks
    order = np.lexsort((flight[seat], task))
    seat, part, side, task = seat[order], part[order], side[order], task[order]
    number = end[seat] - seat - 1
    later = _ranges(seat + 1, number)
    first = np.flatnonzero(np.diff(task, prepend=-1))
    seats, entries = np.append(first, len(seat)), np.append(0, np.cumsum(number))[np.append(first, len(seat))]
    columns = {"task": task[first].astype("int32")}
    for name, values, kind, ends in (
        ("flight_id", flight[seat], flight_type, seats), ("part", part, "int32", seats), ("side", side, "int32", seats),
        ("passenger_id", passenger[seat], "int64", seats), ("m", m[seat], "int64", seats), ("number", number, "int32", seats),
        ("later", flight[later], flight_type, entries), ("later_m", m[later], "int64", entries),
    ):
        columns[name] = pa.ListArray.from_arrays(pa.array(ends, "int32"), pa.array(values.astype(kind)))
    yield pa.record_batch(columns)


def _meeting_again(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Sums of at least ``least`` for pairs in the same part of a flight."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    del batches
    flight, part, side, passenger, m, number, later, later_m = (pc.list_flatten(rows[c]).to_numpy() for c in rows.column_names[1:])
    del rows
    # Seats are numbered by part of a flight.
    order = np.lexsort((part, flight))
    begin = (np.cumsum(number, dtype="int64") - number)[order]
    flight, part, side, passenger, m, number = (x[order] for x in (flight, part, side, passenger, m, number))
    entry = _ranges(begin, number)
    later, later_m = later[entry], later_m[entry]
    seat = np.repeat(np.arange(len(m)), number)
    meeting = np.cumsum((np.diff(flight, prepend=flight[:1]) != 0) | (np.diff(part, prepend=part[:1]) != 0))[seat]
    # Entries with the same part and later flight stand together, by seat; each meets those after it.
    order = np.lexsort((later, meeting))
    ends = np.append(np.flatnonzero((np.diff(later[order]) != 0) | (np.diff(meeting[order]) != 0)) + 1, len(order))
    size = np.diff(ends, prepend=0)
    others = np.empty(len(order), "int64")
    others[order] = np.repeat(ends, size) - np.arange(len(order)) - 1
    place = np.empty(len(order), "int64")
    place[order] = np.arange(1, len(order) + 1)
    meets = np.flatnonzero(others)
    if not len(meets):
        return
    a_seat, others, place = seat[meets], others[meets], place[meets]
    # All meetings of a seat are looked at together.
    last = np.append(np.flatnonzero(np.diff(a_seat)) + 1, len(a_seat))
    piece = np.cumsum(others)[last - 1] // MEETINGS_AT_ONCE
    stops = last[np.append(np.flatnonzero(np.diff(piece)), len(last) - 1)]
    for start, stop in zip([0, *stops[:-1]], stops):
        a_entry = np.repeat(meets[start:stop], others[start:stop])
        b_entry = order[_ranges(place[start:stop], others[start:stop])]
        a, b = seat[a_entry], seat[b_entry]
        apart = (side[a] < 0) | (side[a] != side[b])
        pair, at = np.unique((a * len(m) + b)[apart], return_inverse=True)
        a, b = pair // len(m), pair % len(m)
        n = m[a] * m[b]
        np.add.at(n, at, (later_m[a_entry] * later_m[b_entry])[apart])
        a, b, n = a[n >= least], b[n >= least], n[n >= least]
        one, two = passenger[a], passenger[b]
        yield pa.record_batch({"passenger_1_id": np.minimum(one, two), "passenger_2_id": np.maximum(one, two), "n": n})


def _few(rows: DataFrame) -> DataFrame:
    """``rows`` written, and broadcast when joined if there are few of them."""
    rows = written(rows, "few_rows")
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _one_flight(usual: DataFrame, least: int) -> DataFrame:
    """Pairs with enough occurrences on a single flight, through repeated rows."""
    x = _few(usual.where(F.col("m") > 1).select("flight_id", F.col("passenger_id").alias("_x"), F.col("m").alias("_x_m")))
    return usual.join(x, "flight_id").where((F.col("_x") != F.col("passenger_id")) & (F.col("_x_m") * F.col("m") >= least)).select(
        F.least("_x", "passenger_id").alias("passenger_1_id"), F.greatest("_x", "passenger_id").alias("passenger_2_id"),
        (F.col("_x_m") * F.col("m")).alias("n"))


def _with_busy(seats: DataFrame, least: int) -> DataFrame:
    """Pairs of which one or both are ``busy``, from everyone aboard their flights."""
    x = _few(seats.where("busy").select("flight_id", F.col("passenger_id").alias("_x"), F.col("m").alias("_x_m")))
    once = ~F.col("busy") | (F.col("_x") < F.col("passenger_id"))
    return seats.join(x, "flight_id").where(once).groupBy("_x", "passenger_id").agg(
        F.sum(F.col("_x_m") * F.col("m")).alias("n")).where(F.col("n") >= least).select(
        F.least("_x", "passenger_id").alias("passenger_1_id"), F.greatest("_x", "passenger_id").alias("passenger_2_id"), "n")


def _with_dates(pairs: DataFrame, bookings: DataFrame) -> DataFrame:
    """``pairs`` with ``flight_date``: the dates of b's rows on each flight that they share.

    They are looked up on the flights of whoever of the two flies less, among the
    bookings of those who are in a pair."""
    pairs = written(pairs, "pairs")
    people = _few(pairs.select(F.explode(F.array("passenger_1_id", "passenger_2_id")).alias("passenger_id")).distinct())
    bookings = bookings.join(people, "passenger_id", "left_semi")
    dates = written(flight_members(bookings, True).drop("m"), "flight_dates")
    aboard = dates.select("flight_id", "passenger_id").distinct()
    flights = aboard.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("_flights"))
    for side in ("1", "2"):
        pairs = pairs.join(flights.select(
            F.col("passenger_id").alias(f"passenger_{side}_id"), F.struct("_flights", "passenger_id").alias(f"_end_{side}")), f"passenger_{side}_id")
    ends = pairs.withColumns({"_few": F.least("_end_1", "_end_2")["passenger_id"], "_many": F.greatest("_end_1", "_end_2")["passenger_id"]})
    shared = ends.drop("_end_1", "_end_2").join(aboard.withColumnRenamed("passenger_id", "_few"), "_few").join(
        aboard.withColumnRenamed("passenger_id", "_many"), ["flight_id", "_many"], "left_semi")
    return shared.join(dates.withColumnRenamed("passenger_id", "passenger_2_id"), ["flight_id", "passenger_2_id"])


def passenger_pairs(bookings: DataFrame, cell: int = DEFAULT_CELL) -> DataFrame:
    """One row per pair of booking rows on the same flight with ids a < b,
    carrying b's date.  m copies of a's row and k of b's give m * k rows."""
    occ = pair_occurrences(bookings, True, cell)
    return occ.select(
        "passenger_1_id",
        "passenger_2_id",
        "flight_date",
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def shared_flight_counts(bookings: DataFrame, cell: int = DEFAULT_CELL) -> DataFrame:
    """Occurrences per pair that ever flew together (repeated rows count again)."""
    return counted_pairs(flight_members(bookings), bookings, cell).withColumnRenamed("n", "flights_together")


def added_pair_counts(earlier: DataFrame, new: DataFrame, cell: int = DEFAULT_CELL) -> DataFrame:
    """Occurrences ``n`` per pair that the bookings ``new`` add to ``earlier`` ones:
    new with new and new with earlier, each counted once."""
    rows = _usable(earlier).select("flight_id", "passenger_id", F.lit(0).alias("_new")).unionByName(
        _usable(new).select("flight_id", "passenger_id", F.lit(1).alias("_new"))
    )
    members = rows.groupBy("flight_id", "passenger_id").agg(
        F.count(F.lit(1)).alias("m"), (F.count(F.lit(1)) - F.sum("_new")).alias("old")
    )
    added = F.col("a_m") * F.col("b_m") - F.col("a_old") * F.col("b_old")
    return (
        pair_members(members, members, full_flights(rows, cell))
        .select(
            F.col("a_passenger_id").alias("passenger_1_id"), F.col("b_passenger_id").alias("passenger_2_id"),
            added.alias("n"),
        )
        .where(F.col("n") > 0)
        .groupBy("passenger_1_id", "passenger_2_id")
        .agg(F.sum("n").alias("n"))
    )


def flown_together(
    bookings: DataFrame, min_flights: int = 3, cell: int = DEFAULT_CELL
) -> DataFrame:
    """Pairs with at least ``min_flights`` shared occurrences (``>=``)."""
    if min_flights > 1:
        rows = _usable(bookings).select("flight_id", "passenger_id", F.lit(1).alias("m"))
        return frequent_pairs(rows, min_flights).withColumnRenamed("n", "flights_together")
    return shared_flight_counts(bookings, cell)


def shared_flight_spans(bookings: DataFrame, cell: int = DEFAULT_CELL) -> DataFrame:
    """Per pair: occurrences with a known date (b's row) and the first and
    last such date.  Pairs whose occurrences are all undated get 0 and nulls."""
    return counted_pairs(flight_members(bookings, True), bookings, cell).withColumnRenamed("n", "flights_together")


def flown_together_in_range(
    bookings: DataFrame,
    min_flights: int = 3,
    start: str | _dt.date = "2017-01-01",
    end: str | _dt.date = "2017-03-01",
    cell: int = DEFAULT_CELL,
    keep: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Pairs with at least ``min_flights`` occurrences dated in ``[start, end]``,
    with the first and last observed date (of b's rows).

    The date filter runs before anything else, on both sides, and reaches
    the Parquet scan as a pushed filter.  ``keep`` chooses among the counted pairs,
    such as a leaderboard; dates are looked up for the chosen ones only.
    """
    in_range = bookings.where(in_date_range("flight_date", start, end))
    if min_flights <= 1:
        return keep(shared_flight_spans(in_range, cell))
    return _with_dates(keep(flown_together(in_range, min_flights, cell)), in_range).groupBy("passenger_1_id", "passenger_2_id").agg(
        F.first("flights_together").alias("flights_together"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )


def pair_stability(
    bookings: DataFrame, min_flights: int = 3, cell: int = DEFAULT_CELL
) -> DataFrame:
    """For each pair with at least ``min_flights`` occurrences, the number of
    distinct (year, month)s of b's dated rows in which they flew together:
    steady companions score many months, a single trip one.  Pairs whose
    shared rows are all undated score 0."""
    return _with_dates(flown_together(bookings, min_flights, cell), bookings).groupBy("passenger_1_id", "passenger_2_id").agg(
        F.first("flights_together").alias("flights_together"),
        F.count_distinct(F.trunc("flight_date", "month")).alias("num_months"),
    )


def leaderboard(df: DataFrame, metric: str, keys: list[str], n: int = 20) -> DataFrame:
    """The ``n`` rows with the greatest ``metric``, ties by ``keys`` ascending
    (nulls first); a top-k, so only ``n`` rows per task are ever merged."""
    return df.orderBy(F.col(metric).desc(), *[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def _distinct_members(bookings: DataFrame) -> DataFrame:
    """Flight members who count once however often their row is repeated."""
    return _usable(bookings).select("flight_id", "passenger_id").distinct().withColumn("m", F.lit(1))


def cooccurrence(bookings: DataFrame, cell: int = DEFAULT_CELL) -> DataFrame:
    """Sparse upper triangle of the passenger co-occurrence matrix.

    Off the diagonal: distinct flights shared by a < b.  On it: distinct
    flights a took.  Repeated rows count once.
    """
    members = _distinct_members(bookings)
    off = counted_pairs(members, bookings, cell).withColumnRenamed("n", "flights_together")
    diagonal = members.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("flights_together")).select(
        F.col("passenger_id").alias("passenger_1_id"),
        F.col("passenger_id").alias("passenger_2_id"),
        "flights_together",
    )
    return off.unionByName(diagonal)


def cotravel_degree(pairs: DataFrame) -> DataFrame:
    """Per passenger in a pair table: number of companions and strongest tie."""
    sides = pairs.select(F.explode(F.array("passenger_1_id", "passenger_2_id")).alias("passenger_id"), "flights_together")
    return sides.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("num_companions"),
        F.max("flights_together").alias("max_flights_together"),
    )


def with_pair_names(pairs: DataFrame, travellers: DataFrame) -> DataFrame:
    """Both passengers' names for each pair; a passenger listed twice doubles
    the pair's rows, an unknown one contributes null names."""
    names = travellers.where(F.col("passenger_id").isNotNull())
    one = names.select(
        F.col("passenger_id").alias("passenger_1_id"),
        F.col("first_name").alias("first_name_1"),
        F.col("last_name").alias("last_name_1"),
    )
    two = names.select(
        F.col("passenger_id").alias("passenger_2_id"),
        F.col("first_name").alias("first_name_2"),
        F.col("last_name").alias("last_name_2"),
    )
    return (
        pairs.join(one, "passenger_1_id", "left")
        .join(two, "passenger_2_id", "left")
        .select(
            "passenger_1_id", "passenger_2_id", "flights_together",
            "first_name_1", "last_name_1", "first_name_2", "last_name_2",
        )
    )


def traveller_similarity(
    bookings: DataFrame, min_shared: int = 3, min_jaccard: float = 0.5, cell: int = DEFAULT_CELL
) -> DataFrame:
    """Pairs whose sets of distinct flights overlap strongly (exact Jaccard).

    A passenger with fewer than ``min_shared`` flights cannot qualify and is left
    out before any pair is formed.  The sizes of both sets are looked up for the
    pairs that share enough flights.
    """
    members = _distinct_members(bookings)
    sizes = members.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("nf")).where(F.col("nf") >= min_shared)
    members = members.join(sizes, "passenger_id", "left_semi").select("flight_id", "passenger_id", "m")
    if min_shared > 1:
        shared = frequent_pairs(members, min_shared).withColumnRenamed("n", "shared")
    else:
        shared = counted_pairs(members, bookings, cell).withColumnRenamed("n", "shared")
    for side in ("1", "2"):
        shared = shared.join(
            sizes.select(F.col("passenger_id").alias(f"passenger_{side}_id"), F.col("nf").alias(f"_nf{side}")), f"passenger_{side}_id")
    scored = shared.withColumn("jaccard", F.col("shared") / (F.col("_nf1") + F.col("_nf2") - F.col("shared")))
    return scored.where(F.col("jaccard") >= min_jaccard).select("passenger_1_id", "passenger_2_id", "shared", "jaccard")


# Expected-result SQL (DuckDB dialect, over a view named bookings) stating what the
# operators return with the standard parameters; tests compare.
PASSENGER_PAIRS_SQL = """
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id, b.flight_date
FROM bookings a JOIN bookings b
  ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
"""

SHARED_FLIGHT_COUNTS_SQL = f"""
SELECT passenger_1_id, passenger_2_id, count(*) AS flights_together
FROM ({PASSENGER_PAIRS_SQL}) GROUP BY 1, 2
"""

FLOWN_TOGETHER_SQL = f"""
SELECT * FROM ({SHARED_FLIGHT_COUNTS_SQL}) WHERE flights_together >= 3
"""

SHARED_FLIGHT_SPANS_SQL = f"""
SELECT passenger_1_id, passenger_2_id, count(flight_date) AS flights_together,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM ({PASSENGER_PAIRS_SQL}) GROUP BY 1, 2
"""

FLOWN_TOGETHER_IN_RANGE_SQL = """
WITH kept AS (
  SELECT * FROM bookings WHERE flight_date BETWEEN DATE '2017-01-01' AND DATE '2017-03-01'
)
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id,
       count(*) AS flights_together, min(b.flight_date) AS first_date,
       max(b.flight_date) AS last_date
FROM kept a JOIN kept b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

PAIR_STABILITY_SQL = f"""
SELECT passenger_1_id, passenger_2_id, count(*) AS flights_together,
       count(DISTINCT date_trunc('month', flight_date)) AS num_months
FROM ({PASSENGER_PAIRS_SQL}) GROUP BY 1, 2 HAVING count(*) >= 3
"""

FLOWN_TOGETHER_TOP20_SQL = f"""
SELECT * FROM ({FLOWN_TOGETHER_SQL})
ORDER BY flights_together DESC, passenger_1_id, passenger_2_id LIMIT 20
"""

FLOWN_TOGETHER_IN_RANGE_TOP20_SQL = f"""
SELECT * FROM ({FLOWN_TOGETHER_IN_RANGE_SQL})
ORDER BY flights_together DESC, passenger_1_id, passenger_2_id LIMIT 20
"""

FLOWN_TOGETHER_WITH_NAMES_SQL = f"""
SELECT p.passenger_1_id, p.passenger_2_id, p.flights_together,
       t1.first_name AS first_name_1, t1.last_name AS last_name_1,
       t2.first_name AS first_name_2, t2.last_name AS last_name_2
FROM ({FLOWN_TOGETHER_SQL}) p
LEFT JOIN travellers t1 ON t1.passenger_id = p.passenger_1_id
LEFT JOIN travellers t2 ON t2.passenger_id = p.passenger_2_id
"""

COOCCURRENCE_SQL = """
WITH m AS (SELECT DISTINCT flight_id, passenger_id FROM bookings
           WHERE flight_id IS NOT NULL AND passenger_id IS NOT NULL)
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id,
       count(*) AS flights_together
FROM m a JOIN m b ON a.flight_id = b.flight_id AND a.passenger_id <= b.passenger_id
GROUP BY 1, 2
"""

COTRAVEL_DEGREE_SQL = f"""
WITH p AS ({FLOWN_TOGETHER_SQL}),
sides AS (SELECT passenger_1_id AS passenger_id, flights_together FROM p
          UNION ALL SELECT passenger_2_id, flights_together FROM p)
SELECT passenger_id, count(*) AS num_companions, max(flights_together) AS max_flights_together
FROM sides GROUP BY passenger_id
"""

FLIGHT_PARTIES_SQL = f"""
WITH RECURSIVE aboard AS (SELECT DISTINCT flight_id, passenger_id FROM bookings
                          WHERE flight_id IS NOT NULL AND passenger_id IS NOT NULL),
pairs AS MATERIALIZED ({FLOWN_TOGETHER_SQL}),
companions AS (SELECT passenger_1_id AS a, passenger_2_id AS b FROM pairs
               UNION ALL SELECT passenger_2_id, passenger_1_id FROM pairs),
links AS MATERIALIZED (
  SELECT x.flight_id, c.a, c.b FROM aboard x JOIN companions c ON c.a = x.passenger_id
  JOIN aboard y ON y.flight_id = x.flight_id AND y.passenger_id = c.b
),
reached AS (
  SELECT flight_id, passenger_id, passenger_id AS other FROM aboard
  UNION SELECT r.flight_id, r.passenger_id, l.b
  FROM reached r JOIN links l ON l.flight_id = r.flight_id AND l.a = r.other
)
SELECT flight_id, passenger_id, min(other) AS party_id, count(*) AS party_size
FROM reached GROUP BY 1, 2
"""

TRAVELLER_SIMILARITY_SQL = """
WITH m AS (SELECT DISTINCT flight_id, passenger_id FROM bookings
           WHERE flight_id IS NOT NULL AND passenger_id IS NOT NULL),
sizes AS (SELECT passenger_id, count(*) AS nf FROM m GROUP BY passenger_id),
shared AS (
  SELECT a.passenger_id AS p1, b.passenger_id AS p2, count(*) AS shared
  FROM m a JOIN m b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
  GROUP BY 1, 2
)
SELECT p1 AS passenger_1_id, p2 AS passenger_2_id, shared,
       shared / (s1.nf + s2.nf - shared) AS jaccard
FROM shared JOIN sizes s1 ON s1.passenger_id = p1 JOIN sizes s2 ON s2.passenger_id = p2
WHERE shared >= 3 AND shared / (s1.nf + s2.nf - shared) >= 0.5
"""
