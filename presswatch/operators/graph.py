"""Actor co-occurrence graph: vocabulary, baskets, weighted edges and graph measures.

Nodes are a bounded vocabulary (the top k persons and top k organizations), so
every per-node structure here is bounded by 2k, not by the data.  Documents are
the large side: edge weights are the off-diagonal entries of X^T X, where X has
one row per document and one column per vocabulary actor, computed sparsely
from each document's own vocabulary actors and folded by partial aggregation.

Iterative measures (components, diameter, communities) write each step below the
shared work folder; only counts and sums reach the driver.
"""

from __future__ import annotations

import sys
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presswatch.functions import actor_key, actor_label, items
from presswatch.operators.actors import actor_counts, top_actors
from presswatch.operators.communities import graph_communities, louvain
from presswatch.operators.components import connected
from presswatch.session import work_root, written_once


def chosen_keys(corpus: DataFrame, k: int = 25) -> DataFrame:
    """(kind, actor key, n) of the top k persons and top k organizations; per kind a key keeps its larger n."""
    top = top_actors(actor_counts(corpus, ("person", "organization")), k)
    keyed = top.select("kind", actor_key("actor").alias("actor"), "n")
    return keyed.groupBy("kind", "actor").agg(F.max("n").alias("n"))


def actor_vocabulary(chosen: DataFrame) -> DataFrame:
    """One node per key; a key chosen as both kinds becomes an organization with its count."""
    pri = F.when(F.col("kind") == "organization", 1).otherwise(0)
    best = chosen.groupBy("actor").agg(F.max(F.struct(pri.alias("p"), "kind", "n")).alias("s"))
    return best.select("actor", "s.kind", "s.n")


def key_lists(chosen: DataFrame) -> tuple[list[str], list[str]]:
    """The chosen person and organization keys (at most k each) as driver-side lists."""
    rows = chosen.select("kind", "actor").collect()
    persons = sorted(r["actor"] for r in rows if r["kind"] == "person")
    orgs = sorted(r["actor"] for r in rows if r["kind"] == "organization")
    return persons, orgs


def basket_items(corpus: DataFrame, person_keys: list[str], org_keys: list[str], min_items: int = 2,
                 require_both: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """(record_id, items) and the columns ``keep``: each record's vocabulary keys, repeats kept; small baskets dropped."""
    p = F.filter(F.transform(items("persons"), lambda x: actor_key(x)), lambda x: x.isin(person_keys))
    o = F.filter(F.transform(items("organizations"), lambda x: actor_key(x)), lambda x: x.isin(org_keys))
    none = F.array().cast("array<string>")
    rows = corpus
    if require_both:
        rows = rows.where(F.col("persons").isNotNull() & F.col("organizations").isNotNull())
    basket = F.concat(F.coalesce(p, none), F.coalesce(o, none))
    return rows.select("record_id", *keep, basket.alias("items")).where(F.size("items") >= min_items)


def actor_baskets(baskets: DataFrame) -> DataFrame:
    """(record_id, actor, n) computed row-locally from each basket (no shuffle)."""
    per = F.transform(
        F.array_distinct("items"),
        lambda a: F.struct(a.alias("actor"), F.size(F.filter("items", lambda x: x == a)).cast("bigint").alias("n")),
    )
    return baskets.select("record_id", F.explode(per).alias("b")).select("record_id", "b.actor", "b.n")


def cooccurrence_edges(baskets: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(src, dst, weight), per value of the columns ``by``, with src < dst: weight = sum over records of n(src) * n(dst).

    Each basket lists its distinct vocabulary actors with their counts and emits
    the products for its own actor pairs row-locally; a basket holds at most the
    2k vocabulary actors, so this is bounded by the vocabulary, not by the data.
    The sum then runs as a partial aggregate, so each task ships at most one row
    per vocabulary pair to the shuffle.
    """
    per = F.transform(
        F.array_sort(F.array_distinct("items")),
        lambda a: F.struct(a.alias("a"), F.size(F.filter("items", lambda x: x == a)).cast("bigint").alias("n")),
    )
    pairs = F.flatten(F.transform(
        per, lambda x: F.transform(
            F.filter(per, lambda y: y["a"] > x["a"]),
            lambda y: F.struct(x["a"].alias("src"), y["a"].alias("dst"), (x["n"] * y["n"]).alias("w")))))
    cells = baskets.select(*by, F.explode(pairs).alias("e"))
    return cells.groupBy(*by, F.col("e.src").alias("src"), F.col("e.dst").alias("dst")).agg(
        F.sum("e.w").cast("bigint").alias("weight"))


def shared_records(corpus: DataFrame) -> DataFrame:
    """(src, dst, weight) with src < dst for all actors: the number of records that name both, repeats counted once."""
    none = F.array().cast("array<string>")
    named = F.concat(*[F.coalesce(F.transform(items(kind), lambda x: actor_key(x)), none) for kind in ("persons", "organizations")])
    actors = corpus.select(F.array_distinct(named).alias("actors")).select("actors", F.explode("actors").alias("src"))
    return (actors.select("src", F.explode(F.filter("actors", lambda other: other > F.col("src"))).alias("dst"))
            .groupBy("src", "dst").agg(F.count("*").alias("weight")))


def actor_network(edges: DataFrame, resolution: float = 0.9) -> DataFrame:
    """Per linked actor: its links, their summed weight, its community and the part of the weight that stays within it.

    An actor with many links and a small ``inside`` part joins separate circles.
    """
    found = actor_communities(edges, resolution)
    home = found.select("actor", "community")
    ends = (_directed(edges).join(home.toDF("a", "own"), "a").join(home.toDF("b", "other"), "b")
            .groupBy(F.col("a").alias("actor")).agg(
                F.count("*").alias("links"), F.sum("weight").alias("degree"),
                F.sum(F.when(F.col("own") == F.col("other"), F.col("weight")).otherwise(0)).alias("within")))
    return ends.join(found, "actor").select(
        "actor", "links", "degree", "community", (F.col("within") / F.col("degree")).alias("inside"), "modularity")


def _directed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), "weight").unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"), "weight"))


def degrees(edges: DataFrame) -> DataFrame:
    """(actor, degree): summed weight of the edges touching each actor."""
    return _directed(edges).groupBy(F.col("a").alias("actor")).agg(F.sum("weight").cast("bigint").alias("degree"))


def weighted_degree(edges: DataFrame, k: int = 30) -> DataFrame:
    order = [F.desc("degree"), F.asc("actor")]
    top = degrees(edges).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "actor", "degree")


def graph_density(edges: DataFrame) -> DataFrame:
    nodes = _directed(edges).select("a").distinct().agg(F.count("*").alias("nodes"))
    e = edges.agg(F.count("*").alias("edges"))
    one = nodes.withColumn("_k", F.lit(1)).join(F.broadcast(e.withColumn("_k", F.lit(1))), "_k").drop("_k")
    v = F.col("nodes").cast("double")
    return one.select("nodes", "edges", F.when(F.col("nodes") >= 2, 2.0 * F.col("edges") / (v * (v - 1.0)))
                      .alias("density"))


def _nodes(edges: DataFrame) -> DataFrame:
    return _directed(edges).select(F.col("a").alias("actor")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(actor, component): component = smallest actor reachable."""
    return connected(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).toDF("actor", "component")


def graph_diameter(edges: DataFrame) -> DataFrame:
    """Longest shortest path (hops) over connected pairs, by multi-source breadth-first search.

    The visited set holds (source, node) pairs, bounded by the squared vocabulary size.
    """
    spark = edges.sparkSession
    work_root(spark)
    adj = _directed(edges).select("a", "b").checkpoint()
    nodes = _nodes(edges)
    frontier = nodes.select(F.col("actor").alias("s"), F.col("actor").alias("v")).checkpoint()
    visited = frontier
    diameter = 0
    n_nodes = nodes.count()
    for d in count(1):
        step = frontier.join(adj, frontier["v"] == adj["a"]).select("s", F.col("b").alias("v")).distinct()
        step = step.join(visited, ["s", "v"], "left_anti").checkpoint()
        if step.count() == 0:
            break
        diameter = d
        visited = visited.unionByName(step).checkpoint()
        frontier = step
    comps = connected_components(edges).select("component").distinct().count()
    return spark.createDataFrame(
        [(diameter if n_nodes else None, comps)], "diameter int, components bigint")


def modularity(edges: DataFrame, assign: DataFrame, resolution: float, m: float) -> float:
    """Q = sum over communities of w_in/m - resolution * (d/2m)^2."""
    a = assign.select(F.col("actor").alias("src"), F.col("comm").alias("cs"))
    b = assign.select(F.col("actor").alias("dst"), F.col("comm").alias("cd"))
    inside = edges.join(a, "src").join(b, "dst").where(F.col("cs") == F.col("cd")).agg(
        F.sum("weight").alias("w")).first()["w"] or 0.0
    tot = degrees(edges).join(assign, "actor").groupBy("comm").agg(F.sum("degree").alias("d")).agg(
        F.sum(F.col("d").cast("double") * F.col("d").cast("double")).alias("dd")).first()["dd"] or 0.0
    return float(inside) / m - resolution * tot / (4.0 * m * m)


def actor_communities(edges: DataFrame, resolution: float = 0.9, task_edges: int = 100_000) -> DataFrame:
    """(actor, community, modularity): a connected, locally modularity-optimal partition.

    No single actor can raise modularity by moving to a neighbour's community.
    Communities are named by their smallest actor.  A graph of at most
    ``task_edges`` edges is solved in one task, any larger one in joins and
    groupings (see ``communities.louvain``).
    """
    spark = edges.sparkSession
    m, n = edges.agg(F.sum("weight").cast("double"), F.count("*")).first()
    if not m:
        return spark.createDataFrame([], "actor string, community string, modularity double")
    if n <= task_edges:
        found = edges.select("src", "dst", "weight").groupBy().applyInPandas(
            lambda graph: graph_communities(graph, resolution), "actor string, community string")
    else:
        found = louvain(edges, resolution).withColumnRenamed("node", "actor")
    found = written_once(found)
    q = modularity(edges, found.withColumnRenamed("community", "comm"), resolution, m)
    return found.select("actor", "community", F.lit(q).alias("modularity"))


def graph_snapshots(edges: DataFrame, resolution: float = 0.9) -> DataFrame:
    """Edges (month, src, dst, weight) with the communities of their ends in the month's own graph.

    Months are spread over tasks; a month's graph is bounded by the vocabulary.
    """
    def partition(month):
        total = float(month["weight"].sum())
        found = graph_communities(month, resolution).set_index("actor")["community"]
        month = month.assign(src_community=month["src"].map(found), dst_community=month["dst"].map(found))
        degree = month.groupby("src_community")["weight"].sum().add(
            month.groupby("dst_community")["weight"].sum(), fill_value=0)
        inside = month.loc[month["src_community"] == month["dst_community"], "weight"].sum()
        return month.assign(modularity=inside / total - resolution * ((degree / (2 * total)) ** 2).sum())

    return edges.select("month", "src", "dst", "weight").groupBy("month").applyInPandas(
        partition, "month date, src string, dst string, weight bigint, src_community string, dst_community string, "
                   "modularity double")


def actor_graph_nodes(edges: DataFrame, vocabulary: DataFrame, communities: DataFrame) -> DataFrame:
    """Drawing table: label, kind, count, display size n^0.6, weighted degree, community."""
    nodes = degrees(edges)
    return (nodes.join(vocabulary, "actor", "left").join(communities.select("actor", "community"), "actor", "left")
            .select("actor", actor_label("actor").alias("label"), "kind", "n",
                    F.pow(F.col("n").cast("double"), F.lit(0.6)).alias("size"), "degree", "community"))


# Ship this module's pandas functions with the task by value, so executors run
# them without the package installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
