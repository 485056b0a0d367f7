"""Near-duplicate vectors by p-stable hashing.

Unit vectors are projected on random directions and the projections are cut
into steps.  Vectors that agree in all steps of a table share a bucket; several
tables make it near certain that close vectors meet.  Only vectors that meet are compared,
exactly, and a pair that meets in several tables counts in the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.common import by_group, connected, in_blocks, stored

# Vectors of one bucket that are compared in one go.
BLOCK = 1024


def buckets_of(vectors: np.ndarray, tables: int, projections: int, step: float) -> np.ndarray:
    """A bucket number for each vector and table."""
    random = np.random.default_rng(vectors.shape[1])
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    shift = random.uniform(0, step, tables * projections)
    mixing = random.integers(1, 2 ** 62, projections) * 2 + 1
    steps = np.floor((vectors @ directions + shift) / step).astype(np.int64)
    mixed = (steps.reshape(len(vectors), tables, projections) * mixing).sum(axis=2)
    return mixed ^ (mixed >> 31)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def local_components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable within a symmetric link matrix."""
    low = ids.copy()
    while True:
        nearby = np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(low, nearby)
        if (new == low).all():
            return low
        low = new


def near_vectors(rows: DataFrame, least_cosine: float = 0.98, tables: int = 32, projections: int = 16,
                 step: float = 2.0) -> DataFrame:
    """Links and components of vectors with one label and a cosine of ``least_cosine`` or more.

    ``rows`` needs vec_id, embedding and label.  Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (smallest id reachable) and ``kept``.
    Rows without id, label or vector, zero vectors, and those with null or non-finite components link with
    nothing.  Copies of one vector are compared once and counted each.  The default hashing finds a pair at
    the threshold with a probability of about 0.9999; closer ones more surely.  For far more vectors per label, raise
    ``projections`` and ``tables`` together.
    """
    usable = ("vec_id is not null and label is not null and size(embedding) > 0 "
              "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) "
              "and exists(embedding, x -> x <> 0)")
    rows = rows.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    usable_rows = rows.where(F.coalesce(F.expr(usable), F.lit(False)))

    @F.pandas_udf("array<long>")
    def tabled(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for _, own in vectors.groupby(vectors.map(len)):
            found = buckets_of(unit(np.stack(own.to_numpy()).astype(np.float64)), tables, projections, step)
            out.iloc[own.index] = pd.Series(list(found), index=own.index)
        return out

    distinct = stored(usable_rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                   .withColumn("buckets", tabled("embedding")))
    members = (distinct.select("id", "label", F.size("embedding").alias("width"), F.posexplode("buckets").alias("table", "bucket"))
               .withColumn("place", F.xxhash64("label", "width", "table", "bucket")))
    shared = members.groupBy("place").agg(F.count("*").alias("members_in_key")).where("members_in_key > 1")
    met = in_blocks(members.join(shared, "place").select("id", "place", "table", "members_in_key"), "id", BLOCK)
    compared = met.join(distinct.select("id", "embedding", "copies", "buckets", F.xxhash64("label").alias("label_key")), "id")

    def compare(group: dict[str, np.ndarray]) -> list[tuple]:
        if len({len(vector) for vector in group["embedding"]}) > 1:
            return []
        vectors, buckets = unit(np.stack(group["embedding"]).astype(np.float64)), np.stack(group["buckets"])
        ids, table, own = group["id"], group["table"][0], group["own"]
        linked = (vectors @ vectors.T >= least_cosine) & (ids[:, None] != ids[None, :])
        linked &= group["label_key"][:, None] == group["label_key"][None, :]
        if group["left"][0] != group["right"][0]:
            linked &= own[:, None] != own[None, :]
        for earlier in range(table):
            linked &= buckets[:, earlier, None] != buckets[None, :, earlier]
        low = local_components(linked, ids)
        return [(int(i), int(j), int(n)) for i, j, n in zip(ids, low, linked @ group["copies"]) if n]

    links = stored(by_group(compared, ["place", "left", "right"], compare, "id long, low long, links long"))
    components = connected(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counted = (distinct.select("id", "label", "embedding", "copies")
               .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left"))
    found = stored(counted.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                  F.coalesce("component_id", "id").alias("component_id")))
    unlinked = rows.where(~F.coalesce(F.expr(usable), F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (usable_rows.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id").union(unlinked)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
