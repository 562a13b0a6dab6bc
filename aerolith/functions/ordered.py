"""Skew-safe ordered scans: positions, running sums and neighbours per key.

A per-key window (``Window.partitionBy(key).orderBy(...)``) puts every row of a
key into one task.  That is the cheapest plan, one shuffle, until one key holds a
large share of the table (a pooled account, or the null id) and its task becomes
the whole job.  ``scan_in_order`` therefore counts the rows of each key first and
uses the plain window for keys of at most ``CHUNK_ROWS`` rows.  Only the rows of
larger keys take these steps:

1. they are range-partitioned by ``(key, order...)`` into chunks of about
   ``CHUNK_ROWS`` rows, so a hot key is cut into several consecutive chunks,
   and ten times the rows give ten times the chunks.  The chunked rows are
   written to the shared checkpoint folder once, so that every later step sees
   the same chunks;
2. a window over ``(key, chunk)`` computes chunk-local positions, running
   sums and previous rows, with every task bounded by the chunk size;
3. a small table with one row per ``(key, chunk)`` turns the local values
   into global ones: chunk offsets, totals, the previous chunk's last row and
   the key's first row;
4. one join on ``(key, chunk)`` applies them.  The big side is already
   partitioned on those columns by step 2, so only the small table moves.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.session import work_folder

_KN, _KV, _CHUNK, _LPOS = "_scan_knull", "_scan_kval", "_scan_chunk", "_scan_lpos"

# Most rows of a key that one task sorts, and the aimed number of rows in a chunk.
CHUNK_ROWS = 250_000
# Rows of all keys that one task sorts, about.
TASK_ROWS = 1_000_000


def _dealt(df: DataFrame, rows: int, keys: Sequence[str]) -> DataFrame:
    """``df`` shuffled by ``keys`` to as many tasks as its ``rows`` take; a session's
    usual number of tasks is kept while that is enough."""
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def _large_keys(keyed: DataFrame, most: int) -> DataFrame:
    """The keys with more than ``most`` rows and their numbers of rows, stored.

    Rows are counted before they are shuffled, so a hot key is no burden here.
    """
    spark = keyed.sparkSession
    path = work_folder(spark, "large_keys")
    large = keyed.groupBy(_KN, _KV).agg(F.count(F.lit(1)).alias("_scan_size")).where(F.col("_scan_size") > most)
    large.write.parquet(path)
    return spark.read.schema(large.schema).parquet(path)


def _in_chunks(keyed: DataFrame, order: Sequence[Column], chunks: int) -> DataFrame:
    """``keyed`` with the number of each row's chunk; chunks follow each other
    in the order of key and ``order``."""
    spark = keyed.sparkSession
    path = work_folder(spark, "ordered_scan")
    ranged = keyed.repartitionByRange(chunks, _KN, _KV, *order)
    ranged.withColumn(_CHUNK, F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def scan_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    position: str | None = "seq_no",
    running_sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
    first: Mapping[str, str] | None = None,
    key_rows: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
    summary: Callable[[DataFrame], DataFrame] = lambda scanned: scanned,
) -> DataFrame:
    """Add per-key ordered quantities to every row of ``df``.

    ``order``         column names; rows of a key are ordered by them,
                      ascending with nulls first (strings by code point).
    ``position``      0-based rank of the row among its key's rows.
    ``running_sums``  name -> numeric column; inclusive running sum per key.
    ``previous``      name -> column; the value on the previous row of the key,
                      null on the key's first row.
    ``first``         name -> column; the value on the key's first row.
    ``key_rows``      name of a column holding the key's row count.
    ``chunk_rows``    keys with more rows than this are cut into chunks.
    ``summary``       what to return of the scanned rows, if not the rows; it may
                      group by the key.  Ordinary keys are summed up in the task
                      that scanned them, so their rows aren't shuffled again.

    Rows with a null key form one key.  Rows tied on ``key`` and every order
    column must be interchangeable (equal in the columns read), which holds
    whenever ``order`` lists all the columns that matter.
    """
    running_sums = dict(running_sums or {})
    previous = dict(previous or {})
    first = dict(first or {})
    order_cols = [F.col(c).asc_nulls_first() for c in order]

    zero = F.lit(0).cast(df.schema[key].dataType)
    keyed = df.withColumn(_KN, F.col(key).isNull()).withColumn(
        _KV, F.coalesce(F.col(key), zero)
    )
    rows = keyed.count()
    large = _large_keys(keyed, chunk_rows)
    rows_of_large = large.agg(F.sum("_scan_size")).first()[0]
    if not rows_of_large:
        return summary(_scan_whole_keys(_dealt(keyed, rows, [key]), key, order_cols, position, running_sums, previous, first, key_rows))
    large = large.drop("_scan_size")
    whole = _dealt(keyed.join(large, [_KN, _KV], "left_anti"), rows - rows_of_large, [key])
    cut = _in_chunks(keyed.join(large, [_KN, _KV], "left_semi"), order_cols, -(-rows_of_large // chunk_rows))
    cut = _dealt(cut, rows_of_large, [_KN, _KV, _CHUNK])
    return summary(_scan_whole_keys(whole, key, order_cols, position, running_sums, previous, first, key_rows)).unionByName(
        summary(_scan_chunks(cut, order_cols, position, running_sums, previous, first, key_rows)))


def _scan_whole_keys(
    keyed: DataFrame, key: str, order_cols: Sequence[Column], position: str | None, running_sums: Mapping[str, Column],
    previous: Mapping[str, str], first: Mapping[str, str], key_rows: str | None,
) -> DataFrame:
    """The quantities of ``scan_in_order`` from one window over each key."""
    in_order = Window.partitionBy(key).orderBy(*order_cols)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = {position: (F.row_number().over(in_order) - 1).cast("long")} if position else {}
    added |= {name: F.sum(expr).over(so_far) for name, expr in running_sums.items()}
    added |= {name: F.lag(source).over(in_order) for name, source in previous.items()}
    added |= {name: F.first(source).over(so_far) for name, source in first.items()}
    if key_rows:
        added[key_rows] = F.count(F.lit(1)).over(Window.partitionBy(key))
    return keyed.withColumns(added).drop(_KN, _KV)


def _scan_chunks(
    chunked: DataFrame, order_cols: Sequence[Column], position: str | None, running_sums: Mapping[str, Column],
    previous: Mapping[str, str], first: Mapping[str, str], key_rows: str | None,
) -> DataFrame:
    """The quantities of ``scan_in_order`` for keys that are cut into chunks."""
    chunk_keys = [_KN, _KV, _CHUNK]
    local_w = Window.partitionBy(*chunk_keys).orderBy(*order_cols)
    running_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumn(_LPOS, F.row_number().over(local_w) - 1)
    for name, expr in running_sums.items():
        local = local.withColumn(f"_scan_rs_{name}", F.sum(expr).over(running_w))
    for name, source in previous.items():
        local = local.withColumn(f"_scan_pv_{name}", F.lag(F.col(source)).over(local_w))

    # One row per (key, chunk): its size, sums, and first and last rows, read
    # off the chunk-local window.
    seg_aggs = [F.count(F.lit(1)).alias("_scan_n")]
    for name, expr in running_sums.items():
        seg_aggs.append(F.sum(expr).alias(f"_scan_tot_{name}"))
    if previous:
        last_row = F.struct(*[F.col(src).alias(name) for name, src in previous.items()])
        seg_aggs.append(F.max_by(last_row, F.col(_LPOS)).alias("_scan_last"))
    if first:
        first_row = F.struct(*[F.col(src).alias(name) for name, src in first.items()])
        seg_aggs.append(F.min_by(first_row, F.col(_LPOS)).alias("_scan_first"))
    segments = local.groupBy(*chunk_keys).agg(*seg_aggs)

    key_w = Window.partitionBy(_KN, _KV).orderBy(_CHUNK)
    before_w = key_w.rowsBetween(Window.unboundedPreceding, -1)
    whole_w = key_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = segments.withColumn(
        "_scan_off", F.coalesce(F.sum("_scan_n").over(before_w), F.lit(0))
    )
    for name in running_sums:
        offsets = offsets.withColumn(
            f"_scan_off_{name}",
            F.coalesce(F.sum(f"_scan_tot_{name}").over(before_w), F.lit(0)),
        )
    if previous:
        offsets = offsets.withColumn("_scan_prev_last", F.lag("_scan_last").over(key_w))
    if first:
        offsets = offsets.withColumn("_scan_key_first", F.first("_scan_first").over(whole_w))
    if key_rows:
        offsets = offsets.withColumn("_scan_key_rows", F.sum("_scan_n").over(whole_w))
    offsets = offsets.drop(
        "_scan_n", "_scan_last", "_scan_first", *[f"_scan_tot_{n}" for n in running_sums]
    )

    out = local.join(offsets, chunk_keys, "inner")
    if position:
        out = out.withColumn(position, (F.col("_scan_off") + F.col(_LPOS)).cast("long"))
    for name in running_sums:
        out = out.withColumn(name, F.col(f"_scan_off_{name}") + F.col(f"_scan_rs_{name}"))
    for name in previous:
        out = out.withColumn(
            name,
            F.when(F.col(_LPOS) == 0, F.col("_scan_prev_last")[name]).otherwise(
                F.col(f"_scan_pv_{name}")
            ),
        )
    for name in first:
        out = out.withColumn(name, F.col("_scan_key_first")[name])
    if key_rows:
        out = out.withColumn(key_rows, F.col("_scan_key_rows"))
    helpers = [c for c in out.columns if c.startswith("_scan_")]
    return out.drop(*helpers)
