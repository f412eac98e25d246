"""Connected components of a graph given as an edge table.

Alternates two steps: every node points its larger neighbours, then its
smaller ones, at the least node it knows. Each step is a partial aggregation
and a join on the node, so a node with very many edges is split like any
skewed join key; no group is gathered and nothing reaches the driver but
two counts a round. Rounds grow with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger.session import materialize


def _pointed(edges: DataFrame, keep: Column | None = None) -> DataFrame:
    """Each edge (u, v) becomes (v, least of u and its neighbours)."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    moved = edges.join(least, "u")
    return (moved.where(keep) if keep is not None else moved).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (two long columns): ``id`` and ``component``, the smallest id it reaches.

    Edges with a null end and loops are ignored; nodes without other edges get no row.
    """
    a, b = edges.columns
    e = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    e = materialize(e.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    state = None
    while True:
        now = tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return e.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                e.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        state = now
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pointed(both, F.col("v") > F.col("u")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        e = materialize(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u <> v").distinct())
