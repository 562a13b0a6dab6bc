"""Binary files in the store that Spark reads, listed by Spark and read in parts."""

from __future__ import annotations

import io
from typing import BinaryIO

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of each file in a folder; the contents aren't read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def _locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_stream(path: str) -> BinaryIO:
    """A file from its start on, unzipped if its name ends in .gz."""
    store, name = _locate(path)
    return io.BufferedReader(store.open_input_stream(name, compression="detect"), 1 << 20)


def read_range(path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start`` on, or what there is of them."""
    store, name = _locate(path)
    with store.open_input_file(name) as file:
        return file.read_at(size, start)
