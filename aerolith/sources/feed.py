"""Parse landed booking files from their raw lines.

Each ``(file_name, landed_at)`` is one *delivery* of a file.  Line 1 is the
header; after dropping a leading byte-order mark and one trailing carriage
return it must name ``passengerId, flightId, from, to, date`` in any order,
and fields bind by those names, not by position.  Each later line drops one
trailing carriage return, splits on commas and unwraps fields wrapped whole
in double quotes.  It is valid with exactly five fields, ids that are empty
or signed 64-bit decimal integers, and a date that is empty or a real
``yyyy-MM-dd`` calendar date.  Empty fields are null; country text is kept
verbatim.  A delivery with a bad header has every line rejected.

Everything is expressed with Spark built-ins; the only shuffle is one join
of the lines with their delivery's header (one small row per delivery).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The five field names a header must list, in the feed's own spelling,
# mapped to the column each one fills.
HEADER_FIELDS = {
    "passengerId": "passenger_id",
    "flightId": "flight_id",
    "from": "origin",
    "to": "dest",
    "date": "flight_date",
}

DELIVERY = ["file_name", "landed_at"]
LINE_KEY = ["file_name", "landed_at", "line_no"]
SCAN_COLUMNS = [
    "file_name", "landed_at", "line_no",
    "passenger_id", "flight_id", "origin", "dest", "flight_date",
]
BAD_LINE_COLUMNS = ["file_name", "landed_at", "line_no", "line", "reason"]

# \z is the very end; $ would also match before a final line break.
_ID_PATTERN = r"^[+-]?[0-9]+\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BOM = "﻿"


def _drop_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def _drop_bom(text: Column) -> Column:
    return F.when(text.startswith(_BOM), text.substr(F.lit(2), F.length(text))).otherwise(text)


def _fields(text: Column) -> Column:
    """Split on commas; unwrap a field wrapped whole in double quotes."""

    def unquote(f: Column) -> Column:
        wrapped = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        return F.when(wrapped, f.substr(F.lit(2), F.length(f) - 2)).otherwise(f)

    return F.transform(F.split(text, ",", -1), unquote)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, landed_at, line_no)``; repeats are copies."""
    return lines.dropDuplicates(LINE_KEY)


def delivery_headers(lines: DataFrame) -> DataFrame:
    """One row per delivery that has a line 1, with ``_header_ok`` and the
    1-based position of each named field (``_pos_<column>``)."""
    head = lines.where(F.col("line_no") == 1).select(
        *DELIVERY, F.split(_drop_trailing_cr(_drop_bom(F.col("line"))), ",", -1).alias("_h")
    )
    expected = F.array(*[F.lit(name) for name in sorted(HEADER_FIELDS)])
    ok = (F.size("_h") == len(HEADER_FIELDS)) & (F.array_sort("_h") == expected)
    cols = [F.col(c) for c in DELIVERY] + [ok.alias("_header_ok")]
    for name, column in HEADER_FIELDS.items():
        cols.append(F.array_position("_h", name).cast("int").alias(f"_pos_{column}"))
    return head.select(*cols)


def _valid_id(f: Column) -> Column:
    return (f == "") | (f.rlike(_ID_PATTERN) & f.try_cast("long").isNotNull())


def _valid_date(f: Column) -> Column:
    return (f == "") | (f.rlike(_DATE_PATTERN) & F.try_to_date(f, "yyyy-MM-dd").isNotNull())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every distinct input line with its delivery's verdict and parse.

    Adds ``_kind`` ('header', 'data'), ``_valid`` (bool), ``reason`` (null
    for accepted lines) and the five typed booking columns (null unless the
    line is a valid data line).
    """
    lines = distinct_lines(lines)
    heads = delivery_headers(lines)
    joined = lines.join(heads, DELIVERY, "left")
    header_ok = F.coalesce(F.col("_header_ok"), F.lit(False))
    fields = _fields(_drop_trailing_cr(F.col("line")))
    joined = joined.withColumn("_f", fields)

    def field(column: str) -> Column:
        return F.element_at("_f", F.col(f"_pos_{column}"))

    pid, fid, date = field("passenger_id"), field("flight_id"), field("flight_date")
    five = F.size("_f") == len(HEADER_FIELDS)
    reason = (
        F.when(~header_ok, F.lit("invalid header"))
        .when(F.col("line_no") == 1, F.lit(None))
        .when(~five, F.lit("field count"))
        .when(~_valid_id(pid), F.lit("bad passengerId"))
        .when(~_valid_id(fid), F.lit("bad flightId"))
        .when(~_valid_date(date), F.lit("bad date"))
    )
    parsed = joined.withColumn("reason", reason).withColumn(
        "_kind", F.when(F.col("line_no") == 1, "header").otherwise("data")
    )
    good = F.col("reason").isNull() & (F.col("_kind") == "data")

    def typed(column: str, value: Column) -> Column:
        return F.when(good, value).alias(column)

    return parsed.select(
        *LINE_KEY,
        "line",
        "_kind",
        F.col("reason").isNull().alias("_valid"),
        "reason",
        typed("passenger_id", F.nullif(pid, F.lit("")).try_cast("long")),
        typed("flight_id", F.nullif(fid, F.lit("")).try_cast("long")),
        typed("origin", F.nullif(field("origin"), F.lit(""))),
        typed("dest", F.nullif(field("dest"), F.lit(""))),
        typed("flight_date", F.try_to_date(F.nullif(date, F.lit("")), "yyyy-MM-dd")),
    )


def scan_bookings(lines: DataFrame) -> DataFrame:
    """Valid data lines of every delivery as typed bookings.

    A file delivered twice yields its rows twice; ``first_deliveries`` keeps
    only the earliest delivery of each file.
    """
    parsed = parse_lines(lines)
    return parsed.where((F.col("_kind") == "data") & F.col("_valid")).select(*SCAN_COLUMNS)


def bad_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every rejected line, stored text unchanged, with a reason."""
    return parse_lines(lines).where(~F.col("_valid")).select(*BAD_LINE_COLUMNS)


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: its number among the file's deliveries (by
    landing time), its line count, and accepted and rejected data lines."""
    return audit_deliveries(parse_lines(lines))


def audit_deliveries(parsed: DataFrame) -> DataFrame:
    """``deliveries`` from lines that ``parse_lines`` has parsed."""
    per_delivery = parsed.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.count_if((F.col("_kind") == "data") & F.col("_valid")).alias("num_valid"),
        F.count_if(~F.col("_valid")).alias("num_rejected"),
    )
    order = Window.partitionBy("file_name").orderBy("landed_at")
    return per_delivery.select(
        *DELIVERY,
        F.row_number().over(order).cast("int").alias("delivery_no"),
        "num_lines",
        "num_valid",
        "num_rejected",
    )


def feed_latency(lines: DataFrame) -> DataFrame:
    """Deliveries by ``latency_days``, the days from the flight day in a file's
    name to the (UTC) day on which the delivery landed.

    A name of another form than ``flights_yyyyMMdd_...``, or without a real date
    in that place, gives a null.
    """
    day = F.try_to_date(F.nullif(F.regexp_extract("file_name", r"(?s)^flights_([0-9]{8})_.*", 1), F.lit("")), "yyyyMMdd")
    days = lines.select(*DELIVERY).distinct().select(F.date_diff(F.to_date("landed_at"), day).alias("latency_days"))
    return days.groupBy("latency_days").agg(F.count(F.lit(1)).alias("num_deliveries"))


FEED_LATENCY_SQL = """
SELECT CASE WHEN regexp_matches(file_name, '^flights_[0-9]{8}_')
            THEN landed_at::DATE - try_strptime(file_name[9:16], '%Y%m%d')::DATE END::INT AS latency_days,
       count(*) AS num_deliveries
FROM (SELECT DISTINCT file_name, landed_at FROM flight_csv_lines)
GROUP BY 1
"""


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """``file_name, landed_at`` of the earliest delivery of each file, whether
    or not any of its lines are valid."""
    return lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


def first_delivery_bookings(lines: DataFrame) -> DataFrame:
    """Valid rows of the earliest delivery of each file: later deliveries of a
    file add nothing.  The earliest landing per file is a small aggregate
    joined back, so no file's rows are gathered by a window."""
    return scan_bookings(lines).join(earliest_deliveries(lines), DELIVERY, "left_semi")


# Expected-result SQL (DuckDB dialect, over a view named flight_csv_lines) stating
# what the parser returns; tests compare.  PARSED_LINES_SQL is the shared
# prefix: every distinct line with its delivery's header check and fields.
PARSED_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM flight_csv_lines),
heads AS (
  SELECT file_name, landed_at,
         string_split(CASE WHEN ends_with(h, chr(13)) THEN substr(h, 1, length(h) - 1) ELSE h END, ',') AS hf
  FROM (SELECT file_name, landed_at,
               CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS h
        FROM lines WHERE line_no = 1)
),
parsed AS (
  SELECT l.*, coalesce(len(h.hf) = 5
           AND list_sort(h.hf) = ['date', 'flightId', 'from', 'passengerId', 'to'], false) AS header_ok,
         list_position(h.hf, 'passengerId') AS p_pid, list_position(h.hf, 'flightId') AS p_fid,
         list_position(h.hf, 'from') AS p_from, list_position(h.hf, 'to') AS p_to,
         list_position(h.hf, 'date') AS p_date,
         list_transform(
           string_split(CASE WHEN ends_with(l.line, chr(13)) THEN substr(l.line, 1, length(l.line) - 1)
                             ELSE l.line END, ','),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN substr(f, 2, length(f) - 2) ELSE f END) AS f
  FROM lines l LEFT JOIN heads h ON h.file_name = l.file_name AND h.landed_at = l.landed_at
),
checked AS (
  SELECT *, f[p_pid] AS s_pid, f[p_fid] AS s_fid, f[p_date] AS s_date,
         header_ok AND line_no > 1 AND len(f) = 5
         AND (f[p_pid] = '' OR (regexp_full_match(f[p_pid], '[+-]?[0-9]+') AND TRY_CAST(f[p_pid] AS BIGINT) IS NOT NULL))
         AND (f[p_fid] = '' OR (regexp_full_match(f[p_fid], '[+-]?[0-9]+') AND TRY_CAST(f[p_fid] AS BIGINT) IS NOT NULL))
         AND (f[p_date] = '' OR (regexp_full_match(f[p_date], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND try_strptime(f[p_date], '%Y-%m-%d') IS NOT NULL)) AS data_ok
  FROM parsed
)
"""

CSV_BOOKINGS_SCAN_SQL = PARSED_LINES_SQL + """
SELECT file_name, landed_at, line_no,
       CAST(nullif(s_pid, '') AS BIGINT) AS passenger_id, CAST(nullif(s_fid, '') AS BIGINT) AS flight_id,
       nullif(f[p_from], '') AS origin, nullif(f[p_to], '') AS dest,
       CAST(strptime(nullif(s_date, ''), '%Y-%m-%d') AS DATE) AS flight_date
FROM checked WHERE data_ok
"""

CSV_BAD_LINES_KEYS_SQL = PARSED_LINES_SQL + """
SELECT file_name, landed_at, line_no, line FROM checked
WHERE NOT header_ok OR (line_no > 1 AND NOT data_ok)
"""

FEED_DELIVERIES_SQL = PARSED_LINES_SQL + """
SELECT file_name, landed_at,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS INTEGER) AS delivery_no,
       count(*) AS num_lines, count(*) FILTER (WHERE data_ok) AS num_valid,
       count(*) FILTER (WHERE NOT header_ok OR (line_no > 1 AND NOT data_ok)) AS num_rejected
FROM checked GROUP BY file_name, landed_at
"""
