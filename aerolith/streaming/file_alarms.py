"""Alarms for booking files that are overdue, raised and withdrawn while files land.

A file is named ``flights_yyyyMMdd_`` and its series, and each series has a file for
every day between its first and its last.  The stream keeps the days of each series
with the time at which they landed.  A timer wakes a series when its next missing file
becomes due: time is the latest landing time of any file, so it also passes where
nothing of the series lands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MAX_DAYS = 3

_DAY_MS = 86_400_000
#: Days since 1970 that have landed, when (in microseconds), and days reported missing and late.
_STATE = "days array<int>, landed array<long>, missing array<int>, late array<int>"
#: What happens to a missing file; one that hasn't landed has ``landed`` = -1.
EVENTS = "series string, day int, landed long"


def _watch(max_days: int):
    def watch(key: tuple[str], rows: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days, landed, missing, late = state.get if state.exists else ([], [], [], [])
        first, missing, late = dict(zip(days, landed)), set(missing), set(late)
        for batch in rows:
            for day, at in batch.dropna(subset="day").groupby("day")["landed"].min().items():
                first[int(day)] = min(int(at), first.get(int(day), int(at)))
        now, events, next_due = state.getCurrentWatermarkMs(), [], None
        for day in range(min(first), max(first) + 1) if first else ():
            due = (day + max_days) * _DAY_MS
            if day in first:
                if first[day] >= due * 1000 and day not in late:
                    late.add(day)
                    events.append((key[0], day, first[day]))
            elif due > now:
                next_due = due if next_due is None else min(next_due, due)
            elif day not in missing:
                missing.add(day)
                events.append((key[0], day, -1))
        state.update((list(first), list(first.values()), sorted(missing), sorted(late)))
        if next_due is not None:
            # A timer goes off once time is later than its own.
            state.setTimeoutTimestamp(next_due - 1)
        if events:
            yield pd.DataFrame(events, columns=["series", "day", "landed"]).astype({"day": "int32"})

    return watch


def start_alarms(lines: DataFrame, log: str, checkpoint: str, max_days: int = MAX_DAYS) -> StreamingQuery:
    """Watch a stream of landed lines in landing order and write what happens to the
    folder ``log``: each alarm when it is raised, and again when its file lands.
    Ends when all that has landed is read; started again, it goes on from there."""
    pattern = r"(?s)^flights_([0-9]{8})_(.*)"
    day = F.try_to_date(F.nullif(F.regexp_extract("file_name", pattern, 1), F.lit("")), "yyyyMMdd")
    # Files with other names belong to no series, but tell the time: they aren't filtered out.
    named = lines.withWatermark("landed_at", "0 seconds").select(
        F.when(day.isNotNull(), F.regexp_extract("file_name", pattern, 2)).otherwise("").alias("series"),
        F.unix_date(day).alias("day"), F.unix_micros("landed_at").alias("landed"), "landed_at")
    events = named.groupBy("series").applyInPandasWithState(
        _watch(max_days), EVENTS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return (events.writeStream.format("parquet").option("path", log).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def alarms(log: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """``series, flight_day, due_at, withdrawn_at``: a row for each file that was
    overdue; ``withdrawn_at`` is null as long as it hasn't landed."""
    day = F.date_from_unix_date("day")
    return log.groupBy("series", "day").agg(F.max(F.nullif("landed", F.lit(-1))).alias("landed")).select(
        "series", day.alias("flight_day"), F.date_add(day, max_days).cast("timestamp").alias("due_at"),
        F.timestamp_micros("landed").alias("withdrawn_at"))


# DuckDB SQL over the view flight_csv_lines for max_days = 3; tests compare.
MISSING_FILE_ALARMS_SQL = """
WITH files AS (
  SELECT file_name[18:] AS series, try_strptime(file_name[9:16], '%Y%m%d')::DATE AS day, min(landed_at) AS landed_at
  FROM flight_csv_lines WHERE regexp_matches(file_name, '^flights_[0-9]{8}_') GROUP BY ALL
), expected AS (
  SELECT series, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM files WHERE day IS NOT NULL GROUP BY series
)
SELECT series, day AS flight_day, (day + 3)::TIMESTAMP::TIMESTAMPTZ AS due_at, landed_at AS withdrawn_at
FROM expected LEFT JOIN files USING (series, day)
WHERE (landed_at IS NULL OR landed_at::TIMESTAMPTZ >= due_at)
  AND due_at <= (SELECT max(landed_at)::TIMESTAMPTZ FROM flight_csv_lines)
"""
