"""Approximate aggregates for very large groups, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# percentile_approx keeps a mergeable quantile summary per group; a relative rank
# error of 1/ACCURACY (here 0.01%) is well inside a 1% rank tolerance.
ACCURACY = 10_000


def approx_median_of(column: str) -> Column:
    """The approximate median of a column's values, nulls left out."""
    return F.percentile_approx(column, 0.5, ACCURACY)


def heavy_hitters(counts_input: DataFrame, support: float = 0.00075) -> DataFrame:
    """Actors per kind whose count is at least ``support`` of the kind's occurrences.

    The count is a partial-then-final aggregate (map-side combine, so one hot
    actor never reaches one task whole); the per-kind totals are a tiny
    aggregate joined back by broadcast.  Counts are exact, which meets any
    one-sided error bound, and the support threshold sits between the bounds
    of "must appear" and "must not appear".
    """
    counts = counts_input.groupBy("kind", "actor").agg(F.count("*").alias("approx_n"))
    totals = counts.groupBy("kind").agg(F.sum("approx_n").alias("total"))
    return counts.join(F.broadcast(totals), "kind").where(
        F.col("approx_n") >= F.lit(support) * F.col("total")).select("kind", "actor", "approx_n")
