"""Every job with expected-result SQL returns exactly the rows DuckDB returns, on
the smallest tables and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest
from aerolith.plans import jobs
from aerolith.sources import feed
from aerolith.streaming import replay

from .compare import assert_same_rows
from .conftest import duck_views


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_bad_lines_match_expected_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = jobs.csv_bad_lines(spark, folder)
    assert got.where("reason IS NULL").count() == 0
    assert_same_rows(got.drop("reason"), duck_views(folder).sql(feed.CSV_BAD_LINES_KEYS_SQL))
