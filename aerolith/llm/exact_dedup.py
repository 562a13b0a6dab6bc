"""Exact duplicates among texts, found by comparing more and more of them.

Texts of a length that occurs once have no equal.  Of the others, only those are
hashed in full whose length and beginning occur again.  Each step counts its keys
over all rows and passes the repeated ones on as a set of bits.  The set has a
fixed size, so every task can hold it, and texts never move: each is compared
where it is read.  Where keys share a bit, a few texts more are hashed than need
be; no duplicate is lost, and only the hash of a whole text decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import stored

#: Characters that are hashed before the whole text is.
BEGINNING = 256
#: Bits in a set of repeated keys, in words of 64: 2 MB as numbers, about 20 MB in a task.
BITS = 1 << 24


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def _repeated(texts: DataFrame, key: Column) -> DataFrame:
    """``texts`` with the column ``repeated``: false where no other row has the
    same ``key``.  Rows with a null key are left out of account."""
    again = texts.where(key.isNotNull()).groupBy(key.alias("key")).count().where("count > 1")
    words = again.select(_bit(F.col("key")).alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("bits"))
    words = F.broadcast(stored(words, "repeated-keys"))
    keyed = texts.withColumn("bit", F.when(key.isNotNull(), _bit(key)))
    found = keyed.join(words, F.expr("bit div 64") == F.col("word"), "left")
    return found.withColumn("repeated", F.coalesce(F.expr("getbit(bits, cast(bit % 64 AS int)) = 1"), F.lit(False))).drop(
        "bit", "word", "bits")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` without ``text``, and ``keep_id, group_size, kept``.

    Rows with equal texts form a group; a null text counts as empty.  Of each
    group the row with the largest doc_id stays, a null id being the smallest,
    and of rows that share that id just one.  ``keep_id`` is its doc_id.  Every
    row is returned, an empty table gives an empty table, and columns with one of
    the names that are added here are replaced.
    """
    names = [c for c in documents.columns if c not in ("text", "keep_id", "group_size", "kept")]
    texts = documents.select(F.struct(*names).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    length = F.octet_length("text")
    beginning = F.when(F.col("repeated"), F.xxhash64(length, F.substring("text", 1, BEGINNING)))
    full = F.when(F.col("repeated"), F.sha2("text", 256))
    same_length = _repeated(texts, length).withColumn("beginning", beginning)
    same_beginning = _repeated(same_length.drop("repeated"), F.col("beginning"))
    # Written once, so that the numbers that tell equal rows apart stay the same.
    hashed = stored(same_beginning.select("row", full.alias("hash"), F.monotonically_increasing_id().alias("number")), "hashed-texts")

    order = F.struct(F.col("row.doc_id").isNotNull(), F.col("row.doc_id"), F.col("number"))
    groups = hashed.where("hash IS NOT NULL").groupBy("hash").agg(
        F.max_by(F.struct("row.doc_id", "number"), order).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    grouped = hashed.where("hash IS NOT NULL").join(groups, "hash").select(
        "row.*", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("number") == F.col("keep.number")).alias("kept"))
    alone = hashed.where("hash IS NULL").select(
        "row.*", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return grouped.unionByName(alone)
