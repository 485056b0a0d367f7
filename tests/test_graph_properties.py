"""Graph measures on a planted graph and community optimality on real edges."""

import os
import random

import pytest
from pyspark.sql import functions as F

from presswatch.operators import graph
from presswatch.operators.components import connected
from presswatch.plans import graph as graph_plans
from tests.conftest import data_root


@pytest.fixture(scope="module")
def two_triangles(spark):
    # Two triangles a-b-c and d-e-f joined by the single edge c-d, unit weights.
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("d", "e"), ("d", "f"), ("e", "f"), ("c", "d")]
    return spark.createDataFrame([(s, d, 1) for s, d in edges], "src string, dst string, weight bigint")


def test_density_components_diameter(two_triangles):
    row = graph.graph_density(two_triangles).first()
    assert (row["nodes"], row["edges"]) == (6, 7)
    assert row["density"] == pytest.approx(7 / 15)
    comps = {r["component"] for r in graph.connected_components(two_triangles).collect()}
    assert comps == {"a"}
    d = graph.graph_diameter(two_triangles).first()
    assert (d["diameter"], d["components"]) == (3, 1)


@pytest.mark.parametrize("length", [1, 2, 70])
def test_components_of_chains_and_random_graphs(spark, length):
    rng = random.Random(length)
    chain = list(range(length + 1))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(1000 + rng.randrange(60), 1000 + rng.randrange(60)) for _ in range(40)] + [(5000, 5000)]
    reach = {i: i for pair in pairs for i in pair}
    for _ in reach:
        for a, b in pairs:
            reach[a] = reach[b] = min(reach[a], reach[b])
    linked = {i for a, b in pairs if a != b for i in (a, b)}
    found = connected(spark.createDataFrame(pairs + pairs[:3], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((i, reach[i]) for i in linked)


def test_components_without_edges(spark):
    assert connected(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("task_edges", [100_000, 0])
def test_communities_recover_triangles(two_triangles, task_edges):
    got = {r["actor"]: r["community"] for r in graph.actor_communities(two_triangles, 0.9, task_edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d"}


def test_degrees_sum_to_twice_weight(two_triangles):
    total = graph.degrees(two_triangles).agg(F.sum("degree")).first()[0]
    assert total == 2 * two_triangles.agg(F.sum("weight")).first()[0]


def _q(adj, comm, m, gamma=0.9):
    q = 0.0
    for c in set(comm.values()):
        members = {a for a, x in comm.items() if x == c}
        w_in = sum(w for (a, b), w in adj.items() if a in members and b in members) / 2
        d = sum(w for (a, b), w in adj.items() if a in members)
        q += w_in / m - gamma * (d / (2 * m)) ** 2
    return q


@pytest.mark.parametrize("task_edges", [100_000, 0])
def test_communities_are_local_optimum(spark, task_edges):
    tables = os.path.join(data_root(), "sf0.01")
    edges = graph_plans._stored_edges(spark, tables)
    rows = edges.collect()
    adj = {}
    for r in rows:
        adj[(r["src"], r["dst"])] = r["weight"]
        adj[(r["dst"], r["src"])] = r["weight"]
    m = float(sum(r["weight"] for r in rows))
    result = graph.actor_communities(edges, task_edges=task_edges).collect()
    comm = {r["actor"]: r["community"] for r in result}
    q0 = _q(adj, comm, m)
    assert result[0]["modularity"] == pytest.approx(q0)
    for actor in comm:
        for nb in {b for (a, b) in adj if a == actor}:
            trial = dict(comm)
            trial[actor] = comm[nb]
            assert _q(adj, trial, m) <= q0 + 1e-9
    for c in set(comm.values()):
        members = {a for a, x in comm.items() if x == c}
        seen, todo = set(), [next(iter(members))]
        while todo:
            u = todo.pop()
            if u in seen:
                continue
            seen.add(u)
            todo += [b for (a, b) in adj if a == u and b in members]
        assert seen == members


def test_each_month_has_its_own_communities(spark, two_triangles):
    months = two_triangles.withColumn("month", F.explode(F.array(*[F.lit(m).cast("date") for m in ("2016-01-01", "2016-02-01")])))
    later = months.where((F.col("month") == "2016-01-01") | (F.col("src") < "d") & (F.col("dst") < "d"))
    rows = graph.graph_snapshots(later).collect()
    assert len(rows) == 10
    for r in rows:
        assert (r.src_community, r.dst_community) == ("a" if r.src < "d" else "d", "a" if r.dst < "d" else "d")
        assert r.modularity == pytest.approx(6 / 7 - 0.45 if r.month.month == 1 else 0.1)


def test_months_add_up_to_the_whole_graph(spark):
    tables = os.path.join(data_root(), "sf0.01")
    summed = graph_plans.actor_graph_snapshot(spark, tables).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    whole = graph_plans.cooccurrence_edges(spark, tables)
    assert {tuple(r)[:2] for r in summed.collect()} <= {tuple(r)[:2] for r in whole.collect()}
    weights = {(r.src, r.dst): r.weight for r in whole.collect()}
    assert all(r.weight <= weights[r.src, r.dst] for r in summed.collect())  # records without a valid time are in no month
