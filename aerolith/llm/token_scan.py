"""Lengths of the documents in flat token files that have no index.

Such a file is nothing but token ids, with an end-of-document id after each
document.  The files are cut into blocks of equal size whatever they hold, and
each block is searched for the separator at once.  A document that spans blocks
is put together from a running maximum over the blocks' last separators, which
needs one small row for each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.files import list_files, read_range
from aerolith.llm.storage import stored

BLOCK_TOKENS = 1 << 21


def _find(end: int, width: int, block: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(read_range(path, start * width, block * width), f"<u{width}")
                ends = start + np.flatnonzero(ids == end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([start]), pa.array([start + len(ids)]),
                     pa.array([ends], pa.list_(pa.int64()))], names=["file", "block", "stop", "ends"])

    return run


def document_lengths(spark: SparkSession, folder: str, end: int, width: int = 4, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file, document, start, n_tokens`` for each document of the token files in ``folder``.

    Ids are little-endian unsigned numbers of ``width`` bytes; ``end`` closes a
    document and isn't counted.  Documents are numbered from 0 in each file and
    start at a place counted in ids.  Two separators in a row hold an empty
    document; ids after the last separator are a document too.  An empty file
    has no row.
    """
    files = list_files(spark, folder).select("path", F.floor(F.col("length") / width).alias("n")).where("n > 0")
    starts = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(block_tokens))).alias("start"))
    blocks = stored(starts.repartition("path", "start").mapInArrow(
        _find(end, width, block_tokens), "file string, block long, stop long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = blocks.select("file", "block", "stop", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    summary = summary.withColumns({
        "closed": F.coalesce(F.sum("n").over(before), F.lit(0)),
        "open_from": F.coalesce(F.max("last").over(before) + 1, F.lit(0)),
        "final": F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull(),
    })
    summary = stored(summary.select("file", "block", "closed", "open_from", "final"), "stitches")
    # A file's last document may lack its separator; it ends with the file.
    rest = F.when(F.col("final") & (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("open_from") - 1) < F.col("stop") - 1),
                  F.array("stop")).otherwise(F.array().cast("array<long>"))
    stitched = blocks.join(summary, ["file", "block"]).withColumn("ends", F.concat("ends", rest))
    starts = F.concat(F.array("open_from"), F.transform("ends", lambda e: e + 1))
    documents = stitched.select("file", "closed", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
    return documents.where("col.end IS NOT NULL").select(
        "file", (F.col("closed") + F.col("pos")).alias("document"), "col.start",
        (F.col("col.end") - F.col("col.start")).alias("n_tokens"))
