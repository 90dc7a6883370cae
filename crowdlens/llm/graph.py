"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.lookup import salted_join
from crowdlens.session import storage_root


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that an edge (a, b) names.

    The component is its smallest node. Each round links the larger
    neighbours of every node, then the smaller ones, to the smallest of them,
    which turns each component into a star in a logarithmic number of rounds.
    Rounds are cut by reliable checkpoints, and nodes with very many edges
    are dealt over several tasks. Loops, repeated edges and edges with a null
    end are ignored, except that a loop's node is its own component.
    """
    storage_root(edges.sparkSession)
    ends = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        "a IS NOT NULL AND b IS NOT NULL")
    first = ends.distinct().checkpoint()
    now, seen = first, None
    while True:
        links = now.where("u <> v")
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _nearest(both).select("u", F.least("u", "m").alias("m"))
        large = (salted_join(both, least, ["u"], "v", "inner", 8).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _nearest(large)
        small = salted_join(large, least, ["u"], "v", "inner", 8).select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = small.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct().checkpoint()
        stamp = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if stamp == seen:
            break
        seen = stamp
    found = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    nodes = first.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
