"""Replay of past deliveries: landed lines served as a stream in landing order.

To rehearse a streaming job on past deliveries, their lines are put into a new
landing folder step by step, each step holding the deliveries of some consecutive
landing times.  Spark writes the files, so any store will do, and a stream over the
folder sees them arrive just as they once did.  All deliveries with one landing time
are in one step, and a step is read by one run of the stream, so no batch splits them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolith.functions.ordered import scan_in_order
from aerolith.session import work_folder
from aerolith.sources.tables import FEED_LINES_SCHEMA

REPLAYED_SCHEMA = T.StructType([*FEED_LINES_SCHEMA, T.StructField("arrival_no", T.LongType())])


def replay(lines: DataFrame, landing: str, steps: int) -> Iterator[int]:
    """Add the lines to the folder ``landing``, in ``steps`` steps of about as many
    landing times, and yield after each.

    ``arrival_no`` counts the distinct landing times up to the line's own.
    """
    spark = lines.sparkSession
    times = scan_in_order(lines.select("landed_at").distinct().withColumn("all", F.lit(0)), "all", ["landed_at"],
                          position="before", key_rows="times")
    times = times.select("landed_at", (F.col("before") + 1).alias("arrival_no"),
                         F.expr(f"cast(before * {steps} div times AS int)").alias("step"))
    staged = work_folder(spark, "replay")
    lines.join(times, "landed_at").select(*REPLAYED_SCHEMA.names, "step").repartition("arrival_no").write.partitionBy("step").parquet(staged)
    for step in range(steps):
        due = spark.read.schema(T.StructType([*REPLAYED_SCHEMA, T.StructField("step", T.IntegerType())])).parquet(staged)
        due.where(F.col("step") == step).drop("step").write.mode("append").parquet(landing)
        yield step


def replay_to(lines: DataFrame, steps: int, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Run a stream over the replayed lines.

    ``start`` gets the stream of lines and starts a query on it that ends when all
    that has landed is read.  It is called anew after every step, so the query also
    shows that it resumes where it stopped.
    """
    spark: SparkSession = lines.sparkSession
    landing = work_folder(spark, "landing")
    for _ in replay(lines, landing, steps):
        start(spark.readStream.schema(REPLAYED_SCHEMA).parquet(landing)).awaitTermination()


FEED_REPLAY_SQL = """
SELECT file_name, line_no, line, landed_at, dense_rank() OVER (ORDER BY landed_at) AS arrival_no FROM flight_csv_lines
"""
