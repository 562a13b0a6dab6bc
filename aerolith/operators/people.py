"""People who may be on the passenger list under several ids.

Comparing every name with every other is out of the question.  Two names that are
at most k typing errors apart have a common remainder: leave out at most k
characters of each, and some result is the same.  Names are therefore listed under
all their remainders, and only names that meet under one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.session import written


def full_name(first: str, last: str) -> Column:
    """First and last name in lower case, with single blanks between words."""
    return F.lower(F.trim(F.regexp_replace(F.concat_ws(" ", first, last), "[ \t]+", " ")))


def _remainders(name: Column, max_distance: int) -> Column:
    """Hashes of all texts that are left of ``name`` without up to ``max_distance`` characters."""
    texts = F.array(name)
    for _ in range(max_distance):
        shorter = F.transform(texts, lambda text: F.transform(
            F.sequence(F.lit(0), F.char_length(text)),
            lambda i: F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.char_length(text)))))
        texts = F.array_distinct(F.concat(texts, F.flatten(shorter)))
    return F.array_distinct(F.transform(texts, lambda text: F.xxhash64(text)))


def traveller_matches(travellers: DataFrame, max_distance: int = 1) -> DataFrame:
    """Pairs of ids with full names at most ``max_distance`` typing errors apart.

    A typing error is a character too many, too few or another one; case and blanks
    don't matter.  Of an id with several names the closest counts.  Rows with an
    unknown id or name, or a blank name, are left out.
    """
    known = travellers.dropna(subset=["passenger_id", "first_name", "last_name"])
    people = known.select("passenger_id", full_name("first_name", "last_name").alias("name")).where("name != ''")
    people = written(people.distinct(), "full_names")
    # Equal names are compared once, however many people bear them.
    listed = people.select("name").distinct().select("name", F.explode(_remainders(F.col("name"), max_distance)).alias("remainder"))
    other = listed.select(F.col("name").alias("other"), "remainder")
    met = listed.join(other, "remainder").where(F.col("name") < F.col("other")).select("name", "other").distinct()
    distance = F.levenshtein("name", "other")
    close = met.withColumn("distance", distance).where(F.col("distance") <= max_distance)

    bearers = people.select(F.col("passenger_id").alias("other_id"), F.col("name").alias("other"))
    similar = people.join(close, "name").join(bearers, "other").where(F.col("passenger_id") != F.col("other_id"))
    same = people.join(bearers, people["name"] == bearers["other"]).where(F.col("passenger_id") < F.col("other_id"))
    pairs = similar.select("passenger_id", "other_id", "distance").unionByName(
        same.select("passenger_id", "other_id", F.lit(0).alias("distance")))
    return pairs.groupBy(F.least("passenger_id", "other_id").alias("passenger_1_id"),
                         F.greatest("passenger_id", "other_id").alias("passenger_2_id")).agg(F.min("distance").alias("distance"))
