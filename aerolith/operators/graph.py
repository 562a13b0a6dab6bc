"""Connected components of a graph held as a table of edges.

Each round runs two steps over the whole edge table.  The first hangs every
node's larger neighbours on the smallest node it can see; the second hangs its
smaller neighbours on the smallest of them.  Both keep the components intact,
and they end with every node linked to its component's smallest node, after
about log(n)^2 rounds at most even for one long chain.  A hub with many edges
is never gathered into one row: its smallest neighbour comes from a partial
aggregate, and the join that hands it out is one that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.operators import cotravel
from aerolith.session import written


def connected_components(
    edges: DataFrame, src: str = "passenger_1_id", dst: str = "passenger_2_id"
) -> DataFrame:
    """``node, component``: the smallest node id in each node's component.

    Edges count in both directions; repeated edges, loops and edges with a
    null end change nothing, and a node without any edge to another node has
    no row.  The rounds go on until the edges stop changing.  Each round is
    written to the session's checkpoint folder, so a lost executor costs one
    round at most.
    """
    a, b = F.col(src), F.col(dst)
    links = (
        edges.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower"))
        .distinct()
    )
    links = written(links, "component_links")
    state = _fingerprint(links)
    while True:
        links = written(_link_smaller(_link_larger(links)), "component_links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("lower").alias("node")).distinct()
    return links.select("node", F.col("lower").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _link_larger(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour or itself."""
    ends = links.select(F.col("lower").alias("seen_by"), F.col("lower").alias("seen")).unionByName(
        links.select(F.col("node").alias("seen_by"), F.col("lower").alias("seen"))
    )
    lowest = ends.groupBy(F.col("seen_by").alias("lower")).agg(F.min("seen").alias("lowest"))
    return links.join(lowest, "lower").select("node", F.col("lowest").alias("lower")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("lower").alias("lowest"))
    moved = (
        links.join(lowest, "node")
        .where(F.col("lower") != F.col("lowest"))
        .select(F.col("lower").alias("node"), F.col("lowest").alias("lower"))
    )
    return lowest.select("node", F.col("lowest").alias("lower")).unionByName(moved).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """A few numbers that change whenever the set of edges does."""
    hashed = F.xxhash64("node", "lower").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def flight_parties(bookings: DataFrame, companions: DataFrame) -> DataFrame:
    """``flight_id, passenger_id, party_id, party_size`` for everyone aboard each flight.

    A party is a group of passengers on one flight who are linked by pairs of
    the table ``companions``, directly or through others aboard; party_id is
    its smallest passenger id.  Someone without a companion aboard is a party
    of one.  Bookings without a flight or passenger id play no part.
    """
    aboard = cotravel.flight_members(bookings).select("flight_id", "passenger_id")
    # Each pair is looked up on the flights of whoever of the two flies less.
    flights = aboard.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("flights"))
    for side in ("1", "2"):
        companions = companions.join(flights.select(
            F.col("passenger_id").alias(f"passenger_{side}_id"), F.struct("flights", "passenger_id").alias(f"end_{side}")), f"passenger_{side}_id")
    pairs = companions.select(F.least("end_1", "end_2")["passenger_id"].alias("passenger_1_id"),
                              F.greatest("end_1", "end_2")["passenger_id"].alias("passenger_2_id"))
    together = pairs.join(aboard.withColumnRenamed("passenger_id", "passenger_1_id"), "passenger_1_id").join(
        aboard.withColumnRenamed("passenger_id", "passenger_2_id"), ["flight_id", "passenger_2_id"], "left_semi")
    seats = [F.struct("flight_id", F.col(p).alias("passenger_id")).alias(p) for p in ("passenger_1_id", "passenger_2_id")]
    linked = connected_components(together.select(*seats)).select(
        "node.flight_id", "node.passenger_id", F.col("component.passenger_id").alias("party_id")
    )
    parties = aboard.join(linked, ["flight_id", "passenger_id"], "left").withColumn(
        "party_id", F.coalesce("party_id", "passenger_id")
    )
    sizes = parties.groupBy("flight_id", "party_id").agg(F.count(F.lit(1)).alias("party_size"))
    return parties.join(sizes, ["flight_id", "party_id"]).select("flight_id", "passenger_id", "party_id", "party_size")


def travel_groups(pairs: DataFrame) -> DataFrame:
    """``passenger_id, group_id, group_size`` for every passenger in a pair
    table: group_id is the smallest id of the connected component."""
    components = connected_components(pairs)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("passenger_id"), F.col("component").alias("group_id"), "group_size"
    )


def companion_circles(pairs: DataFrame) -> DataFrame:
    """For each passenger of a pair table, how many pairs of their companions are
    companions of each other, as a number and as a share.

    Every link is directed from the passenger with fewer companions to the one with
    more.  A triangle is then found once, from its least connected corner, and no
    one has more outgoing links than the square root of twice their total: an
    account that flies with everybody has hardly any.
    """
    links = written(pairs.select("passenger_1_id", "passenger_2_id"), "companion_links")
    sides = links.select(F.explode(F.array("passenger_1_id", "passenger_2_id")).alias("passenger_id"))
    companions = written(sides.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("num_companions")), "companions")
    for side in ("1", "2"):
        ranked = companions.select(F.col("passenger_id").alias(f"passenger_{side}_id"),
                                   F.struct("num_companions", "passenger_id").alias(f"end_{side}"))
        links = links.join(ranked, f"passenger_{side}_id")
    directed = written(links.select(F.least("end_1", "end_2").alias("a"), F.greatest("end_1", "end_2").alias("b")), "directed_links")
    to_c = directed.withColumnRenamed("b", "c")
    closing = directed.select(F.col("a").alias("b"), F.col("b").alias("c"))
    triangles = directed.join(to_c, "a").where(F.col("b") < F.col("c")).join(closing, ["b", "c"])
    corners = triangles.select(F.explode(F.array("a.passenger_id", "b.passenger_id", "c.passenger_id")).alias("passenger_id"))
    counts = corners.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("found"))
    number, possible = F.coalesce("found", F.lit(0)).cast("long"), F.col("num_companions") * (F.col("num_companions") - 1) / 2
    return companions.join(counts, "passenger_id", "left").select(
        "passenger_id", "num_companions", number.alias("num_triangles"),
        F.when(F.col("num_companions") > 1, number / possible).alias("clustering"))


# DuckDB SQL for companions of at least 3 shared flights; tests compare.
COMPANION_CIRCLES_SQL = f"""
WITH p AS MATERIALIZED ({cotravel.FLOWN_TOGETHER_SQL}),
sides AS (SELECT passenger_1_id AS x, passenger_2_id AS y FROM p UNION ALL SELECT passenger_2_id, passenger_1_id FROM p),
sizes AS (SELECT x, count(*) AS n FROM sides GROUP BY x),
closed AS (SELECT s.x, count(*) AS t FROM sides s JOIN sides o ON s.x = o.x AND s.y < o.y
           JOIN p ON p.passenger_1_id = s.y AND p.passenger_2_id = o.y GROUP BY s.x)
SELECT x AS passenger_id, n AS num_companions, coalesce(t, 0) AS num_triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM sizes LEFT JOIN closed USING (x)
"""
