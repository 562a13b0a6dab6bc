"""The five-report batch job over CSV inputs in the original export layout."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from aerolith.sources import tables


def test_csv_files_bind_by_their_own_header(spark, tmp_path):
    # Made-up files of different column orders, with rows that don't fit.
    (tmp_path / "a.csv").write_text(
        'passengerId,flightId,from,to,date\n1,10,uk,"a ""b"", c\nd",2017-01-02\n,11,"",,\nx,12,uk,fr,2017-01-02\n', "utf-8")
    (tmp_path / "b.csv").write_text("date,to,from,flightId,passengerId\n2017-01-03, De,uk,20,2\n2017-02-30,de,uk,21,2\n1,2\n")
    (tmp_path / "c.csv").write_text("1,2,uk,fr,2017-01-02\n")
    rows, bad = tables.load_named_csv(
        spark, f"file://{tmp_path}", tables.BOOKINGS_CSV_COLUMNS, tables.BOOKINGS_SCHEMA)
    day = dt.date(2017, 1, 2)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        (1, 10, "uk", 'a "b", c\nd', day), (None, 11, "", None, None), (2, 20, "uk", " De", dt.date(2017, 1, 3))], key=str)
    assert sorted(r["fields"][0] for r in bad.collect()) == ["1", "1", "2017-02-30", "x"]
