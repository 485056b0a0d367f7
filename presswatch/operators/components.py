"""Connected components of large graphs by star contraction.

Every round hangs each node's larger neighbours on its smallest one, and then its
smaller neighbours too.  A chain shrinks by a part of its length each round, so
the rounds grow with the logarithm of the longest path, not with the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.session import written_once


def _with_smallest(pairs: DataFrame) -> DataFrame:
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("low")), "a")


def _mark(pairs: DataFrame) -> tuple:
    """What changes whenever the set of pairs does."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(edges: DataFrame) -> DataFrame:
    """(id, component_id): the smallest id that each node of the undirected ``edges`` (a, b) can reach.

    Ids are numbers or text.  Nodes without an edge to another node are left out.
    """
    down = written_once(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _mark(down)
    while now != before:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = _with_smallest(large).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        down = written_once(small.where("a <> b").distinct())
        before, now = now, _mark(down)
    roots = down.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return down.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
