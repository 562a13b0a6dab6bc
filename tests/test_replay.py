"""Alarms as files land step by step, and streams that stop between the steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerolith.session import work_folder
from aerolith.streaming import file_alarms, replay

from .helpers import feed_lines


def at(day: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2017, 3, day, hour, tzinfo=dt.timezone.utc)


def test_alarm_is_raised_while_the_file_is_missing_and_withdrawn_when_it_lands(spark):
    landings = {("flights_20170301_a.csv", at(2)): 2, ("flights_20170303_a.csv", at(4)): 1,
                # The file of 2 March is due on the 5th.  Only another file tells that time has passed.
                ("notes.txt", at(6)): 3, ("flights_20170302_a.csv", at(9)): 1, ("flights_20170302_a.csv", at(10)): 1,
                ("flights_20170399_a.csv", at(11)): 1}
    lines = feed_lines(spark, {file: ["x"] * n for file, n in landings.items()})
    log, checkpoint, landing = (work_folder(spark, name) for name in ("log", "checkpoint", "landing"))
    seen = []
    for _ in replay.replay(lines, landing, 6):
        stream = spark.readStream.schema(replay.REPLAYED_SCHEMA).parquet(landing)
        file_alarms.start_alarms(stream, log, checkpoint).awaitTermination()
        events = spark.read.schema(file_alarms.EVENTS).parquet(log)
        seen.append([(r.series, r.flight_day.day, r.withdrawn_at and r.withdrawn_at.day) for r in file_alarms.alarms(events).collect()])
    alarm = "a.csv", 2
    assert seen == [[], [], [(*alarm, None)], [(*alarm, 9)], [(*alarm, 9)], [(*alarm, 9)]]
    assert events.count() == 2


def test_replay_keeps_landing_order_and_landing_times_together(spark):
    lines = feed_lines(spark, {(f"f{i}", at(1 + i // 3)): ["﻿a\r", "", "b"] for i in range(20)})
    landing = work_folder(spark, "landing")
    steps, before = [], 0
    for _ in replay.replay(lines.unionByName(lines), landing, 3):
        landed = spark.read.parquet(landing)
        steps.append(landed.agg(F.max("arrival_no"), F.count_distinct("arrival_no")).first()[:])
        assert landed.where(F.col("arrival_no") > before).count() == landed.count() - 18 * before
        before = steps[-1][0]
    assert steps == [(3, 3), (5, 5), (7, 7)]
    assert landed.drop("arrival_no").exceptAll(lines.unionByName(lines)).isEmpty()


def test_nothing_landed(spark):
    log, checkpoint = work_folder(spark, "log"), work_folder(spark, "checkpoint")
    replay.replay_to(feed_lines(spark, {}), 2, lambda lines: file_alarms.start_alarms(lines, log, checkpoint))
    assert file_alarms.alarms(spark.read.schema(file_alarms.EVENTS).parquet(log)).collect() == []
