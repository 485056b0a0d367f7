"""Communities of large weighted graphs by the Louvain method, in Spark steps.

Nodes move to a neighbour's community while that raises modularity.  Then each
community becomes one node of a smaller graph, and the moves go on there; so
whole groups move at little cost.  At last single nodes of the first graph are
moved until none can gain.

Many nodes move at once.  The most promising move that touches a community
decides whether nodes may leave it or join it in this round, never both.  What a
move can lose because better ones into and out of the same two communities come
first is known beforehand: ``resolution * k * (sum of their degrees) / 2 m^2`` at
most.  Only moves that gain in spite of that are made, so modularity rises with
every round, and the best move of all is always made.

Tables of nodes and edges are only joined and grouped; no task holds a whole
component.  ``graph_communities`` does the same for a graph that fits in one task.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswatch.operators.components import connected
from presswatch.session import written_once

# A move must raise modularity by more than this.
LEAST_GAIN = 1e-10


def both_ways(edges: DataFrame) -> DataFrame:
    """(a, b, w) for each edge (src, dst, weight) and its reverse."""
    weight = F.col("weight").cast("double").alias("w")
    return edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), weight).union(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"), weight))


def best_moves(links: DataFrame, nodes: DataFrame, total: float, resolution: float) -> DataFrame:
    """(node, k, home, target, gain): the best move of each node that can gain by one.

    ``links`` has (a, b, w), ``nodes`` has (node, k, home): a node's degree and its community.
    """
    sizes = nodes.groupBy("home").agg(F.sum("k").alias("size"))
    placed = nodes.join(sizes, "home")
    near = (links.join(placed.select(F.col("node").alias("b"), F.col("home").alias("target"),
                                     F.col("size").alias("target_size")), "b")
            .groupBy(F.col("a").alias("node"), "target").agg(F.sum("w").alias("w"), F.first("target_size").alias("target_size")))
    own = F.col("target") == F.col("home")
    pull = F.col("w") - F.lit(resolution / (2 * total)) * F.col("k") * F.col("target_size")
    stay = (F.coalesce(F.max(F.when(own, F.col("w"))), F.lit(0.0))
            - F.lit(resolution / (2 * total)) * F.first("k") * (F.first("size") - F.first("k")))
    best = near.join(placed, "node").groupBy("node").agg(
        F.first("k").alias("k"), F.first("home").alias("home"), stay.alias("stay"),
        F.max(F.when(~own, F.struct(pull.alias("pull"), "target"))).alias("best"))
    return (best.select("node", "k", "home", "best.target", ((F.col("best.pull") - F.col("stay")) / total).alias("gain"))
            .where(F.col("gain") > LEAST_GAIN))


def together(moves: DataFrame, total: float, resolution: float) -> DataFrame:
    """(node, target): those of the moves that can be made at once, each with a gain."""
    rank = F.struct("gain", "node")
    touched = moves.select(rank.alias("rank"), F.explode(F.array(
        F.struct(F.col("home").alias("community"), F.lit(True).alias("leaves")),
        F.struct(F.col("target").alias("community"), F.lit(False).alias("leaves")))).alias("t"))
    role = touched.groupBy("t.community").agg(F.max_by("t.leaves", "rank").alias("leaves"))
    free = (moves.join(role.where("leaves").select(F.col("community").alias("home")), "home", "left_semi")
            .join(role.where("not leaves").select(F.col("community").alias("target")), "target", "left_semi"))

    def better(community: str):
        ranked = Window.partitionBy(community).orderBy(F.desc("gain"), F.desc("node"))
        return F.sum("k").over(ranked.rowsBetween(Window.unboundedPreceding, -1))

    loss = F.lit(resolution / (2 * total * total)) * F.col("k")
    return (free.withColumn("before", F.coalesce(better("target"), F.lit(0.0)) + F.coalesce(better("home"), F.lit(0.0)))
            .where(F.col("gain") - loss * F.col("before") > 0).select("node", "target"))


def move_nodes(links: DataFrame, nodes: DataFrame, total: float, resolution: float,
               ends_at: float = 0.0) -> tuple[DataFrame, bool]:
    """``nodes`` after moves until none can gain, and whether any was made.

    It ends earlier when all gains in sight fall to the part ``ends_at`` of the first round's.
    """
    first = None
    while True:
        moves = written_once(best_moves(links, nodes, total, resolution))
        gain = moves.agg(F.sum("gain")).first()[0]
        if gain is None or (first is not None and gain <= ends_at * first):
            return nodes, first is not None
        first = first or gain
        nodes = written_once(nodes.join(together(moves, total, resolution), "node", "left")
                             .select("node", "k", F.coalesce("target", "home").alias("home")))


def contracted(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links and nodes of the graph in which each community is one node; links within it only count in its degree."""
    home = nodes.select("node", "home")
    between = (links.join(home.select(F.col("node").alias("a"), F.col("home").alias("from")), "a")
               .join(home.select(F.col("node").alias("b"), F.col("home").alias("to")), "b").where(F.col("from") != F.col("to"))
               .groupBy(F.col("from").alias("a"), F.col("to").alias("b")).agg(F.sum("w").alias("w")))
    merged = nodes.groupBy(F.col("home").alias("node")).agg(F.sum("k").alias("k"))
    return written_once(between), written_once(merged.withColumn("home", F.col("node")))


def connected_parts(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` with each community split into its connected parts, which never lowers modularity."""
    home = nodes.select("node", "home")
    inner = (links.where("a < b").join(home.withColumnsRenamed({"node": "a", "home": "home_a"}), "a")
             .join(home.withColumnsRenamed({"node": "b", "home": "home_b"}), "b").where("home_a = home_b").select("a", "b"))
    return written_once(nodes.join(connected(inner).withColumnRenamed("id", "node"), "node", "left")
                        .select("node", "k", F.coalesce("component_id", "node").alias("home")))


def louvain(edges: DataFrame, resolution: float = 0.9) -> DataFrame:
    """(node, community) of every node with an edge.

    ``edges`` has each pair once: (src, dst, weight), src other than dst, weights
    above 0.  Every community is connected and named by its smallest node, and no
    node can raise modularity by moving to a neighbour's community.  No edges give no rows.
    """
    links = written_once(both_ways(edges))
    total = (links.agg(F.sum("w")).first()[0] or 0.0) / 2
    nodes = written_once(links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("k")).withColumn("home", F.col("node")))
    found, level_links, level = nodes, links, nodes
    while True:
        level, moved = move_nodes(level_links, level, total, resolution, ends_at=0.01)
        if not moved:
            break
        homes = level.select(F.col("node").alias("home"), F.col("home").alias("now"))
        found = written_once(found.join(homes, "home").select("node", "k", F.col("now").alias("home")))
        level_links, level = contracted(level_links, level)
    moved = True
    while moved:
        found, moved = move_nodes(links, connected_parts(links, found), total, resolution)
    names = found.groupBy("home").agg(F.min("node").alias("community"))
    return found.join(names, "home").select("node", "community")


def _settle(near: dict[str, dict[str, float]], degree: dict[str, float], home: dict[str, str], per_degree: float) -> None:
    """Move one node at a time, in ``home``, until none can gain."""
    size = dict.fromkeys(home.values(), 0.0)
    for a in near:
        size[home[a]] += degree[a]
    moved = True
    while moved:
        moved = False
        for a in near:
            pull = {home[a]: 0.0}
            for b, w in near[a].items():
                pull[home[b]] = pull.get(home[b], 0.0) + w
            size[home[a]] -= degree[a]
            worth = {c: w - per_degree * degree[a] * size[c] for c, w in pull.items()}
            best = max(sorted(worth), key=worth.get)
            if worth[best] - worth[home[a]] > LEAST_GAIN * sum(pull.values()):
                home[a], moved = best, True
            size[home[a]] += degree[a]


def graph_communities(edges: pd.DataFrame, resolution: float = 0.9) -> pd.DataFrame:
    """(actor, community) of a graph in memory, with the same steps and promises as ``louvain``."""
    near: dict[str, dict[str, float]] = {}
    for a, b, w in zip(edges["src"], edges["dst"], edges["weight"].astype(float)):
        near.setdefault(a, {})[b] = w
        near.setdefault(b, {})[a] = w
    near = {a: near[a] for a in sorted(near)}
    degree = {a: sum(links.values()) for a, links in near.items()}
    per_degree = resolution / sum(degree.values())
    home = {a: a for a in near}
    groups, group_degree = near, degree
    while True:
        joined = {group: group for group in groups}
        _settle(groups, group_degree, joined, per_degree)
        if len(set(joined.values())) == len(groups):
            break
        home = {a: joined[group] for a, group in home.items()}
        merged: dict[str, dict[str, float]] = {group: {} for group in sorted(set(joined.values()))}
        merged_degree = dict.fromkeys(merged, 0.0)
        for group, links in groups.items():
            own = joined[group]
            merged_degree[own] += group_degree[group]
            for other, w in links.items():
                if joined[other] != own:
                    merged[own][joined[other]] = merged[own].get(joined[other], 0.0) + w
        groups, group_degree = merged, merged_degree
    while True:
        _settle(near, degree, home, per_degree)
        part: dict[str, str] = {}
        for a in near:
            reached = [] if a in part else [a]
            while reached:
                b = reached.pop()
                part[b] = a
                reached.extend(c for c in near[b] if c not in part and home[c] == home[a])
        if len(set(part.values())) == len(set(home.values())):
            return pd.DataFrame({"actor": list(near), "community": [part[a] for a in near]})
        home = part


# Ship this module's pandas functions with the task by value, so executors run
# them without the package installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
