"""Similar names, journeys, infections and itinerary patterns against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations
from os.path import commonprefix

import pytest

from aerolith.operators import graph, people, spread
from aerolith.plans import jobs
from aerolith.sources.tables import TRAVELLERS_SCHEMA

from .helpers import bookings


def edits(a: str, b: str) -> int:
    """Least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def one_edit(a: str, b: str) -> int:
    """Like ``edits``, but 2 stands for all larger numbers; quick enough for a whole table."""
    start = len(commonprefix([a, b]))
    a, b = a[start:][::-1], b[start:][::-1]
    end = len(commonprefix([a, b]))
    return min(2, max(len(a), len(b)) - end)


def expected_matches(rows, most: int, edits=edits) -> dict:
    names = {(i, " ".join(f"{first} {last}".replace("\t", " ").split(" ")).lower()) for i, first, last in rows
             if None not in (i, first, last)}
    names = {(i, " ".join(w for w in name.split(" ") if w)) for i, name in names}
    found = {}
    for (i, a), (j, b) in combinations(sorted(n for n in names if n[1]), 2):
        if i != j and abs(len(a) - len(b)) <= most and (distance := edits(a, b)) <= most:
            found[i, j] = min(distance, found.get((i, j), most))
    return found


@pytest.mark.parametrize("most", [0, 1, 2])
def test_names_within_some_typing_errors(spark, most):
    # Made-up names over few letters, so that many are close.
    rng = random.Random(5)
    rows = [(rng.randrange(150), "".join(rng.choices("aBéж \t", k=rng.randrange(4))), "".join(rng.choices("ab李", k=rng.randrange(4))))
            for _ in range(200)]
    rows += [(None, "a", "b"), (7, None, "b"), (8, "a", None), (9, " ", "\t"), (900, "x" * 300, "y"), (901, "x" * 299, "y")]
    found = people.traveller_matches(spark.createDataFrame(rows * 2, TRAVELLERS_SCHEMA), most).collect()
    assert {(a, b): d for a, b, d in found} == expected_matches(rows, most) and len(found) > 5


def test_names_of_the_passenger_list(spark, data_root):
    rows = [tuple(r) for r in jobs.read_travellers(spark, f"{data_root}/sf0.001").collect()]
    found = jobs.traveller_matches(spark, f"{data_root}/sf0.001").collect()
    assert {(a, b): d for a, b, d in found} == expected_matches(rows, 1, one_edit)


def by_day(rows):
    days = defaultdict(list)
    for row in rows:
        days[row["flight_date"]].append(row)
    return sorted(days.items())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_arrivals_equal_a_walk_through_the_calendar(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    known = jobs.read_bookings(spark, folder).where("flight_date >= '2017-01-01' AND origin IS NOT NULL AND dest IS NOT NULL")
    days = by_day(known.select("origin", "dest", "flight_date").distinct().collect())
    expected = {}
    for source in {row["origin"] for _, rows in days for row in rows}:
        seen = {source}
        for day, rows in days:
            new = {row["dest"] for row in rows if row["origin"] in seen} - seen
            expected |= {(source, country): day for country in new}
            seen |= new
    found = jobs.earliest_arrival(spark, folder).collect()
    assert len(found) == len(expected) and {(a, b): day for a, b, day in found} == expected


def test_no_connection_on_the_day_of_arrival(spark):
    day = [dt.date(2017, 5, d) for d in range(1, 5)]
    table = bookings(spark, [(1, 1, "a", "b", day[0]), (2, 2, "b", "c", day[0]), (3, 3, "b", "c", day[3]), (4, 4, "c", "c", day[3])])
    assert sorted(map(tuple, spread.earliest_arrival(table).collect())) == [("a", "b", day[0]), ("a", "c", day[3]), ("b", "c", day[0])]
    assert spread.earliest_arrival(table, "2018-01-01").collect() == []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_infections_equal_a_walk_through_the_calendar(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = [r for r in jobs.read_bookings(spark, folder).collect() if r["flight_id"] is not None]
    dates, aboard, left = {}, defaultdict(set), defaultdict(set)
    for r in rows:
        flight, person = r["flight_id"], r["passenger_id"]
        if r["flight_date"]:
            dates[flight] = min(dates.get(flight, r["flight_date"]), r["flight_date"])
        if person is not None:
            aboard[flight].add(person)
            if r["origin"] == "cn":
                left[flight].add(person)
    flights = defaultdict(list)
    for flight, day in dates.items():
        flights[day].append(flight)
    exposed = {}
    for day in sorted(flights):
        before = set(exposed)
        for flight in sorted(flights[day]):
            if aboard[flight] & before:
                for person in aboard[flight] - before:
                    if exposed.get(person, (day, None))[1] is None:
                        exposed[person] = (day, flight)
        if dt.date(2017, 1, 1) <= day <= dt.date(2017, 3, 1):
            for flight in flights[day]:
                for person in left[flight] - before:
                    exposed.setdefault(person, (day, None))
    found = jobs.exposure_tracing(spark, folder).collect()
    assert len(found) == len(exposed) > 0 and {p: (day, flight) for p, day, flight in found} == exposed


def test_nobody_is_exposed_without_a_first_case(spark):
    table = bookings(spark, [(1, 1, "a", "b", dt.date(2017, 1, 5)), (None, None, "cn", None, None)])
    assert spread.exposure_tracing(table, "cn", "2017-01-01", "2017-03-01").collect() == []


def has(stops, pattern) -> bool:
    rest = iter(stops)
    return all(country in rest for country in pattern)


def expected_patterns(stops: dict, one_in: int) -> dict:
    countries = {c for path in stops.values() for c in path if c is not None}
    found, level = {}, [()]
    while level:
        level = [(*p, c) for p in level for c in countries]
        counts = {p: sum(has(path, p) for path in stops.values()) for p in level}
        level = [p for p, n in counts.items() if n * one_in >= len(stops)]
        found |= {p: counts[p] for p in level}
    return found


def test_flight_parties_hold_only_companions_aboard(spark):
    # 1 and 2 are companions, as are 2 and 3: all three are one party only where 2 is aboard.
    rows = [(p, f, "a", "b", None) for f, aboard in enumerate([(1, 2, 3), (1, 3), (1, 2, 4), (4,)]) for p in aboard]
    companions = spark.createDataFrame([(1, 2), (2, 3)], "passenger_1_id long, passenger_2_id long")
    got = {(r[0], r[1]): (r[2], r[3]) for r in graph.flight_parties(bookings(spark, rows), companions).collect()}
    assert got == {(0, 1): (1, 3), (0, 2): (1, 3), (0, 3): (1, 3), (1, 1): (1, 1), (1, 3): (3, 1),
                   (2, 1): (1, 2), (2, 2): (1, 2), (2, 4): (4, 1), (3, 4): (4, 1)}
