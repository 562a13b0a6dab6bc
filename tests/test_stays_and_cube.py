"""Common stays on a grid of small cells, and traffic totals from partial results."""

from __future__ import annotations

import datetime as dt

import pytest

from aerolith.operators import cube, stays
from aerolith.plans import jobs

from .compare import assert_same_rows
from .conftest import duck_views
from .helpers import bookings


def day(n: int) -> dt.date:
    return dt.date(2017, 1, 1) + dt.timedelta(days=n)


def test_full_periods_are_spread_without_losing_or_repeating_pairs(spark):
    # Passenger p is in fr from day p % 50 on for 20 to 80 days, and in de before.
    rows = [(p, 10 * p + i, "uk", c, day(d)) for p in range(120)
            for i, (c, d) in enumerate([("de", 0), ("fr", p % 50), ("uk", p % 50 + 20 + p % 61)])]
    table = bookings(spark, rows * 2)
    found = sorted(map(tuple, stays.overlapping_stays(table, 30, cell=7).collect()))
    trips = {p: [("de", 0, p % 50), ("fr", p % 50, p % 50 + 20 + p % 61)] for p in range(120)}
    expected = []
    for a in trips:
        for b in range(a + 1, 120):
            for (country, start, end), (other, from_, to) in zip(trips[a], trips[b]):
                if min(end, to) - max(start, from_) >= 30:
                    expected.append((a, b, country, day(max(start, from_)), day(min(end, to)), min(end, to) - max(start, from_)))
    assert len(expected) > 1000 and found == sorted(expected)


def test_shortest_stay_is_a_day(spark):
    with pytest.raises(ValueError):
        stays.overlapping_stays(bookings(spark, []), 0)
    assert stays.overlapping_stays(bookings(spark, []), 1).collect() == []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cube_counts_exactly_and_estimates_passengers(spark, data_root, tables):
    found = jobs.traffic_cube(spark, f"{data_root}/{tables}").toPandas()
    exact = duck_views(f"{data_root}/{tables}").sql(cube.TRAFFIC_CUBE_SQL).df()
    keys = ["grouped_by", "origin", "dest", "year", "month"]
    found, exact = (t.astype({"year": "Int64", "month": "Int64"}).fillna({"origin": "\0", "dest": "\0", "year": -1, "month": -1})
                    .set_index(keys).sort_index() for t in (found, exact))
    assert found.index.is_unique
    assert found.index.equals(exact.index) and (found["num_bookings"] == exact["num_bookings"]).all()
    assert ((found["approx_passengers"] - exact["approx_passengers"]).abs() <= 0.05 * exact["approx_passengers"]).all()


def test_a_new_month_adds_up_with_stored_ones(spark, data_root):
    table = jobs.read_bookings(spark, f"{data_root}/sf0.001")
    parts = [cube.traffic_partials(table.where(c)) for c in ("passenger_id % 2 = 0", "coalesce(passenger_id % 2, 1) = 1")]
    columns = ["grouped_by", *cube.DIMENSIONS, "num_bookings"]
    whole = cube.traffic_cube(cube.traffic_partials(table)).select(*columns)
    assert cube.traffic_cube(parts[0].unionByName(parts[1])).select(*columns).exceptAll(whole).isEmpty()
