"""Parsing landed booking files from raw lines, with made-up deliveries."""

from __future__ import annotations

import datetime as dt

from aerolith.sources import feed

from .helpers import feed_lines

T1 = dt.datetime(2017, 3, 5, 1, 0, 0)
T2 = dt.datetime(2017, 3, 9, 1, 0, 0)

# Made-up deliveries covering every header and line variant the feed shows.
FILES = {
    ("a.csv", T1): [
        "﻿passengerId,flightId,from,to,date\r",
        "1,10,uk,fr,2017-03-04\r",
        '2,10,"uk","fr",2017-03-04',
        "3,10,,fr,",
        "+4,-10,uk,fr,2017-03-04",
        "5,10,uk,fr",
        "N/A,10,uk,fr,2017-03-04",
        "6,10,uk,fr,04/03/2017",
        "7,10,uk,fr,2017-02-30",
        "",
        "8,99999999999999999999,uk,fr,2017-03-04",
        "9,10, uk,fr,2017-03-04",
    ],
    ("b.csv", T1): [
        "passengerId,flightId,date,from,to",
        "11,20,2017-03-04,de,es",
    ],
    ("b.csv", T2): [
        "passengerId,flightId,date,from,to",
        "11,20,2017-03-04,de,it",
    ],
    ("c.csv", T1): [
        "passengerId,flightId,from,to",
        "12,30,uk,fr",
    ],
}


def test_scan_binds_by_header_name(spark):
    rows = {
        (r["file_name"], r["landed_at"], r["line_no"]): tuple(r)[3:]
        for r in feed.scan_bookings(feed_lines(spark, FILES)).collect()
    }
    d = dt.date(2017, 3, 4)
    assert rows[("a.csv", T1, 2)] == (1, 10, "uk", "fr", d)
    assert rows[("a.csv", T1, 3)] == (2, 10, "uk", "fr", d)
    assert rows[("a.csv", T1, 4)] == (3, 10, None, "fr", None)
    assert rows[("a.csv", T1, 5)] == (4, -10, "uk", "fr", d)
    assert rows[("a.csv", T1, 12)] == (9, 10, " uk", "fr", d)
    assert rows[("b.csv", T1, 2)] == (11, 20, "de", "es", d)
    assert rows[("b.csv", T2, 2)] == (11, 20, "de", "it", d)
    assert len(rows) == 7


def test_bad_lines_and_deliveries_account_for_every_line(spark):
    lines = feed_lines(spark, FILES)
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in feed.bad_lines(lines).collect()}
    assert set(bad) == {("a.csv", n) for n in (6, 7, 8, 9, 10, 11)} | {("c.csv", 1), ("c.csv", 2)}
    audit = {(r["file_name"], r["landed_at"]): tuple(r)[2:] for r in feed.deliveries(lines).collect()}
    assert audit[("a.csv", T1)] == (1, 12, 5, 6)
    assert audit[("b.csv", T1)] == (1, 2, 1, 0)
    assert audit[("b.csv", T2)] == (2, 2, 1, 0)
    assert audit[("c.csv", T1)] == (1, 2, 0, 2)


def test_first_delivery_only(spark):
    kept = feed.first_delivery_bookings(feed_lines(spark, FILES)).collect()
    assert {(r["file_name"], r["landed_at"]) for r in kept} == {("a.csv", T1), ("b.csv", T1)}


def test_repeated_line_rows_are_copies(spark):
    doubled = {k: v for k, v in FILES.items() if k[0] == "b.csv"}
    lines = feed_lines(spark, doubled)
    assert feed.scan_bookings(lines.unionByName(lines)).count() == 2


def test_an_id_with_a_line_break_is_rejected(spark):
    lines = feed_lines(spark, {("c.csv", T1): ["passengerId,flightId,from,to,date", "1\r,10,uk,fr,2017-03-04", "1,10\r,uk,fr,"]})
    assert feed.scan_bookings(lines).count() == 0
    assert feed.bad_lines(lines).count() == 2
