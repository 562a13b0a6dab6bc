"""Next-destination model: learn from itineraries, predict each traveller's
held-out last leg.

Legs are ordered as everywhere else (date, flight, origin, dest, nulls
first).  For passengers with at least ``min_legs`` legs the last leg is held
out; every other leg of every passenger is training data, so held-out dests
never reach a frequency table.

The model is an interpolated Markov chain over countries: a candidate dest
``d`` for a leg from ``o`` whose previous leg departed from ``p`` scores

    P(d | o) + weight * P(d | p, o)

with both probabilities estimated from training-leg counts.  The second term
captures return trips; a small weight keeps sparse contexts from overriding
the well-supported first-order estimate.  Origins never seen in training
fall back to the most frequent dest overall.  Ties go to the smallest dest
by code point.  Every table is an aggregate keyed by countries, so the model
is small however many bookings train it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.columns import LEG_ORDER
from aerolith.functions.ordered import scan_in_order
from aerolith.session import written


def ordered_legs(bookings: DataFrame, min_legs: int = 3) -> DataFrame:
    """Legs with ``prev_origin`` and a ``held_out`` flag on each qualifying
    passenger's last leg."""
    legs = bookings.select("passenger_id", "flight_id", "origin", "dest", "flight_date")
    scanned = scan_in_order(
        legs, "passenger_id", LEG_ORDER, position="leg_no",
        previous={"prev_origin": "origin"}, key_rows="num_legs",
    )
    held_out = (
        F.col("passenger_id").isNotNull()
        & (F.col("num_legs") >= min_legs)
        & (F.col("leg_no") == F.col("num_legs") - 1)
    )
    return scanned.withColumn("held_out", held_out)


def _conditional(training: DataFrame, context: list[str], name: str) -> DataFrame:
    counts = training.groupBy(*context, "dest").agg(F.sum("legs").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(*context))
    return counts.select(*context, "dest", (F.col("_n") / total).alias(name))


def _best(scored: DataFrame, keys: list[str], score: str) -> DataFrame:
    # Highest score, then smallest dest by code point.
    best = scored.groupBy(*keys).agg(
        F.min(F.struct((-F.col(score)).alias("k"), F.col("dest"))).alias("_b")
    )
    return best.select(*keys, F.col("_b.dest").alias("predicted_dest"))


def next_country_predictions(
    bookings: DataFrame, min_legs: int = 3, weight: float = 0.3
) -> DataFrame:
    """``passenger_id, predicted_dest, actual_dest, baseline_dest``."""
    # Legs are put in order once; passengers matter for the held-out ones only.
    legs = written(ordered_legs(bookings, min_legs).select(
        F.when(F.col("held_out"), F.col("passenger_id")).alias("passenger_id"), "prev_origin", "origin", "dest", "held_out"), "model_legs")
    training = written(legs.where(~F.col("held_out") & F.col("dest").isNotNull()).groupBy("prev_origin", "origin", "dest").agg(
        F.count(F.lit(1)).alias("legs")), "training_counts")
    targets = legs.where(F.col("held_out")).select(
        "passenger_id", "prev_origin", "origin", F.col("dest").alias("actual_dest")
    )
    first_order = _conditional(training, ["origin"], "p1")
    second_order = _conditional(
        training.where(F.col("prev_origin").isNotNull()), ["prev_origin", "origin"], "p2"
    )
    # Travellers who come from the same countries get the same prediction.
    context = ["prev_origin", "origin"]
    candidates = targets.select(*context).distinct().join(first_order, "origin").join(
        second_order, ["prev_origin", "origin", "dest"], "left"
    )
    scored = candidates.withColumn("_s", F.col("p1") + F.lit(weight) * F.coalesce("p2", F.lit(0.0)))
    model = _best(scored, context, "_s").withColumnsRenamed({"prev_origin": "_before", "origin": "_from"})
    baseline = _best(first_order, ["origin"], "p1").withColumnRenamed("predicted_dest", "baseline_dest")
    overall = _best(
        training.groupBy("dest").agg(F.sum("legs").alias("_n")).withColumn("_all", F.lit(1)),
        ["_all"],
        "_n",
    ).withColumnRenamed("predicted_dest", "_fallback")
    # One row (the overall favourite) joins every target.
    with_fallback = targets.withColumn("_all", F.lit(1)).join(F.broadcast(overall), "_all", "left")
    return (
        with_fallback.join(F.broadcast(model), F.col("prev_origin").eqNullSafe(F.col("_before")) & (F.col("origin") == F.col("_from")), "left")
        .join(F.broadcast(baseline), "origin", "left")
        .select(
            "passenger_id",
            F.coalesce("predicted_dest", "_fallback").alias("predicted_dest"),
            "actual_dest",
            F.coalesce("baseline_dest", "_fallback").alias("baseline_dest"),
        )
    )


def next_country_model(bookings: DataFrame, min_legs: int = 3) -> DataFrame:
    """``passenger_id, predicted_dest`` for every passenger with a held-out leg."""
    return next_country_predictions(bookings, min_legs).select("passenger_id", "predicted_dest")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of held-out legs predicted exactly, for the model and the
    origin-only baseline."""

    def share(column: str):
        hit = F.col(column).isNotNull() & (F.col(column) == F.col("actual_dest"))
        return F.avg(F.when(hit, 1.0).otherwise(0.0))

    return predictions.agg(share("predicted_dest").alias("model"), share("baseline_dest").alias("baseline"))
