"""Schemas and readers for the three input tables.

Readers always pass an explicit schema: no inference pass over the data, and
a file whose columns drift fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One row per passenger on a flight (a booking, not a flight).
BOOKINGS_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("flight_date", T.DateType()),
    ]
)

# One row per passenger record of the passenger list.
TRAVELLERS_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

# One row per text line of a landed daily booking file.
FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

BOOKING_COLUMNS = [f.name for f in BOOKINGS_SCHEMA.fields]
TRAVELLER_COLUMNS = [f.name for f in TRAVELLERS_SCHEMA.fields]


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The bookings table (``bookings.parquet``) under ``folder``."""
    return spark.read.schema(BOOKINGS_SCHEMA).parquet(_table_path(folder, "bookings"))


def read_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger list (``travellers.parquet``) under ``folder``."""
    return spark.read.schema(TRAVELLERS_SCHEMA).parquet(_table_path(folder, "travellers"))


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed booking files (``flight_csv_lines.parquet``)."""
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(
        _table_path(folder, "flight_csv_lines")
    )


# The bookings and passenger files as originally exported: comma-separated
# with a header, in the feed's own column names.
BOOKINGS_CSV_COLUMNS = {
    "passengerId": "passenger_id",
    "flightId": "flight_id",
    "from": "origin",
    "to": "dest",
    "date": "flight_date",
}
TRAVELLERS_CSV_COLUMNS = {
    "passengerId": "passenger_id",
    "firstName": "first_name",
    "lastName": "last_name",
}


# Stands for a quoted empty field while reading, which Spark would make null.
_EMPTY = "\u0001"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def load_named_csv(
    spark: SparkSession, path: str, columns: dict[str, str], schema: T.StructType
) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of the CSV files in a folder, each with a header.

    ``columns`` maps the header's names to those of ``schema``; every file binds
    its fields by its own header, in whatever order.  An empty field is null, a
    quoted empty one an empty text.  Rows with more or fewer fields than names,
    an id that is no 64-bit integer or a date that doesn't exist, and all rows of
    a file without a proper header, go to the quarantine as ``file``, ``fields``
    (the values as read) and ``record`` (the raw text if the fields don't fit).
    """
    names = [f"_f{i}" for i in range(len(columns))]
    raw_schema = ", ".join(f"{n} string" for n in names) + ", _record string"
    raw = (
        spark.read.schema(raw_schema)
        .options(header="false", multiLine="true", encoding="UTF-8", escape='"', emptyValue=_EMPTY, mode="PERMISSIVE",
                 columnNameOfCorruptRecord="_record", enforceSchema="true")
        .csv(path)
        .select(F.col("_metadata.file_path").alias("file"), F.array(*names).alias("fields"), F.col("_record").alias("record"))
    )
    is_header = F.array_sort("fields") == F.array(*[F.lit(n) for n in sorted(columns)])
    is_header = F.coalesce(is_header, F.lit(False))
    headers = raw.where(is_header).groupBy("file").agg(F.min("fields").alias("header"))
    bound = raw.where(~is_header).join(headers, "file", "left")
    values, valid = [], F.col("record").isNull() & F.col("header").isNotNull()
    for source, target in columns.items():
        kind = schema[target].dataType
        text = F.get("fields", F.array_position("header", source).cast("int") - 1)
        if isinstance(kind, T.StringType):
            values.append(F.when(text == _EMPTY, F.lit("")).otherwise(text).alias(target))
            continue
        value = text.try_cast(kind)
        pattern = _DATE if isinstance(kind, T.DateType) else _INTEGER
        valid = valid & (text.isNull() | (text.rlike(pattern) & value.isNotNull()))
        values.append(value.alias(target))
    bound = bound.withColumn("_valid", valid)
    return bound.where("_valid").select(*values), bound.where("NOT _valid").select("file", "fields", "record")


def read_bookings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bookings from CSV files with the header ``passengerId, flightId, from,
    to, date`` (any order in each file); rows that don't fit are left out."""
    return load_named_csv(spark, path, BOOKINGS_CSV_COLUMNS, BOOKINGS_SCHEMA)[0]


def read_travellers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Passengers from CSV files with the header ``passengerId, firstName,
    lastName`` (any order in each file); rows that don't fit are left out."""
    return load_named_csv(spark, path, TRAVELLERS_CSV_COLUMNS, TRAVELLERS_SCHEMA)[0]
