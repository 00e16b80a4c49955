"""Connected components of an undirected graph held as a DataFrame of edges.

The alternating large-star / small-star method (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) rewrites the edge set until every component is a star
around its least node; it needs O(log^2 n) rounds. Each round is two
grouped minimums (combined map-side, so a hub node with many edges costs
one row per task) and two joins of the edges with those minimums, which
spread a hub's edges over salts (see skew_join).

Each half-round writes its edge set as a Parquet table under the session's
shared checkpoint folder and reads it back. That cuts the lineage, lets a
lost executor's work be recomputed from the last table only, and gives the
optimizer the table's real size (a checkpointed plan would carry forward the
estimate of its joins, which grows with every round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import uuid

from ticketledger.operators.skew import skew_join
from ticketledger.session import shared_base


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as distinct (hi, lo) pairs with hi > lo; self loops dropped."""
    return (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
            .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
            .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the least node of u's closed neighbourhood."""
    sym = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (skew_join(sym.where(F.col("v") > F.col("u")), least, ["u"], "inner")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
            .distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    least = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (skew_join(e, least, ["hi"], "inner").where(F.col("lo") != F.col("m"))
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has one parent and no parent has a parent of its own."""
    parents = e.groupBy("hi").agg(F.count(F.lit(1)).alias("n"))
    if not parents.where("n > 1").isEmpty():
        return False
    return e.join(parents.select(F.col("hi").alias("lo")), "lo", "left_semi").isEmpty()


class _RoundTables:
    """Writes each round's edges to a fresh folder of the shared checkpoint area."""

    def __init__(self, spark):
        self.spark = spark
        self.base = f"{shared_base(spark)}/components/{uuid.uuid4().hex}"
        self.n = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{self.n:04d}"
        self.n += 1
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node on an edge; component is the least node id of its component."""
    rounds = _RoundTables(edges.sparkSession)
    e = rounds.save(_canonical(edges, a, b))
    while not _is_star_forest(e):
        e = rounds.save(_small_star(rounds.save(_large_star(e))))
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def component_sizes(components: DataFrame, node: str, cluster: str, size: str) -> DataFrame:
    """Each node with its component id and the number of nodes in that component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias(size))
    return (components.join(sizes, "component")
            .select(F.col("node").alias(node), F.col("component").alias(cluster), size))
