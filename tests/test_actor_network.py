"""The network of all actors: weights by record, circles, and who joins them."""

import os

import pytest

from presswatch.operators import graph
from presswatch.operators.communities import louvain
from presswatch.operators.corpus import GRAPH_COLUMNS
from presswatch.plans.inputs import strict_corpus
from presswatch.session import written_once
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT
from tests.conftest import data_root


def test_circles_and_who_joins_them(spark):
    records = [("1", "Ann A;Bob;Ann A;", "Sea Org"), ("2", "bob;ann-a", "Sea Org"), ("3", "Cy;Dee;Eve", None),
               ("4", "Cy;Dee;Eve;", ""), ("5", "Bob;Cy", None), ("6", "Alone", None), ("7", None, None)]
    edges = graph.shared_records(spark.createDataFrame(records, "record_id string, persons string, organizations string"))
    rows = {r["actor"]: r for r in graph.actor_network(edges.checkpoint()).collect()}
    assert {a: r["community"] for a, r in rows.items()} == {
        "ann_a": "ann_a", "bob": "ann_a", "sea_org": "ann_a", "cy": "cy", "dee": "cy", "eve": "cy"}
    assert (rows["bob"]["links"], rows["bob"]["degree"], rows["bob"]["inside"]) == (3, 5, pytest.approx(0.8))
    assert rows["dee"]["inside"] == 1


def test_partition_is_about_as_good_as_louvains(spark):
    corpus = strict_corpus(Tables(spark, os.path.join(data_root(), "sf0.001")), ENVIRONMENT, GRAPH_COLUMNS)
    edges = written_once(graph.shared_records(corpus))
    total = edges.agg({"weight": "sum"}).first()[0]
    other = graph.modularity(edges, louvain(edges).toDF("actor", "comm"), 0.9, total)
    assert graph.actor_network(edges).first()["modularity"] >= 0.95 * other
