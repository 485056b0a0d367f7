"""Actor graph jobs: vocabulary, baskets, co-occurrence edges and graph measures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.operators import graph as ops
from presswatch.plans.inputs import strict_corpus
from presswatch.plans.sql_parts import sql_items, strict_cte, with_ctes
from presswatch.operators.corpus import GRAPH_COLUMNS
from presswatch.session import written_once
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, AnyCorpus


@dataclass
class ActorGraph:
    chosen: DataFrame
    vocabulary: DataFrame
    baskets: DataFrame
    nodes: list[str]


def build_graph_inputs(spark: SparkSession, tables_dir: str, k: int = 25, min_items: int = 2,
                       require_both: bool = True, topic: AnyCorpus = ENVIRONMENT) -> ActorGraph:
    corpus = strict_corpus(Tables(spark, tables_dir), topic, GRAPH_COLUMNS)
    chosen = ops.chosen_keys(corpus, k)
    persons, orgs = ops.key_lists(chosen)
    baskets = ops.basket_items(corpus, persons, orgs, min_items, require_both)
    return ActorGraph(chosen, ops.actor_vocabulary(chosen), baskets, sorted(set(persons) | set(orgs)))


def _edges(spark: SparkSession, tables_dir: str, k: int = 25, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    g = build_graph_inputs(spark, tables_dir, k, topic=topic)
    return ops.cooccurrence_edges(g.baskets)


def actor_vocabulary(spark: SparkSession, tables_dir: str, k: int = 25, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """The graph's nodes: top k persons and top k organizations by normalized key."""
    corpus = strict_corpus(Tables(spark, tables_dir), topic, GRAPH_COLUMNS)
    return ops.actor_vocabulary(ops.chosen_keys(corpus, k))


def actor_baskets(spark: SparkSession, tables_dir: str, k: int = 25, min_items: int = 2,
                  require_both: bool = True, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Per strict document, the vocabulary actors it names with their repeat counts."""
    return ops.actor_baskets(build_graph_inputs(spark, tables_dir, k, min_items, require_both, topic).baskets)


def cooccurrence_edges(spark: SparkSession, tables_dir: str, k: int = 25, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Weighted co-occurrence edges between vocabulary actors."""
    return _edges(spark, tables_dir, k, topic)


def weighted_degree(spark: SparkSession, tables_dir: str, k: int = 30, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Actors ranked by the summed weight of their edges."""
    return ops.weighted_degree(_edges(spark, tables_dir, topic=topic), k)


def graph_density(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Density 2E / (V(V-1)) of the co-occurrence graph."""
    return ops.graph_density(_edges(spark, tables_dir, topic=topic))


def _stored_edges(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Edges materialised once for the iterative measures (they re-read them every round)."""
    return _edges(spark, tables_dir, topic=topic).checkpoint()


def connected_components(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Each actor labelled with the smallest actor of its connected component."""
    return ops.connected_components(_stored_edges(spark, tables_dir, topic))


def graph_diameter(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Longest shortest path in hops, and the number of components."""
    return ops.graph_diameter(_stored_edges(spark, tables_dir, topic))


def actor_communities(spark: SparkSession, tables_dir: str, resolution: float = 0.9,
                      topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """A connected, locally modularity-optimal partition of the weighted actor graph."""
    return ops.actor_communities(_stored_edges(spark, tables_dir, topic), resolution)


def actor_graph_nodes(spark: SparkSession, tables_dir: str, k: int = 25, resolution: float = 0.9,
                      topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Node table for drawing: label, kind, count, size, degree and community."""
    g = build_graph_inputs(spark, tables_dir, k, topic=topic)
    edges = ops.cooccurrence_edges(g.baskets).checkpoint()
    return ops.actor_graph_nodes(edges, g.vocabulary, ops.actor_communities(edges, resolution))


def actor_network(spark: SparkSession, tables_dir: str, resolution: float = 0.9, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """The whole network of actors, not only the most cited: who belongs together, and who links separate circles."""
    corpus = strict_corpus(Tables(spark, tables_dir), topic, GRAPH_COLUMNS)
    return ops.actor_network(written_once(ops.shared_records(corpus)), resolution)


def actor_graph_snapshot(spark: SparkSession, tables_dir: str, k: int = 25, resolution: float = 0.9,
                         topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Per month, the co-occurrence edges between the actors of the whole period, and their communities."""
    corpus = strict_corpus(Tables(spark, tables_dir), topic, (*GRAPH_COLUMNS, "published_ts"))
    persons, orgs = ops.key_lists(ops.chosen_keys(corpus, k))
    dated = corpus.withColumn("month", F.to_date(F.trunc("published_ts", "month"))).where(F.col("month").isNotNull())
    baskets = ops.basket_items(dated, persons, orgs, keep=("month",))
    return ops.graph_snapshots(ops.cooccurrence_edges(baskets, ("month",)), resolution)


_KEY = "lower(translate({x}, ' -', '__'))"

_GRAPH_CTES = [strict_cte(), f"""
pc AS (SELECT 'person' AS kind, unnest({sql_items('persons')}) AS actor FROM strict
       UNION ALL SELECT 'organization', unnest({sql_items('organizations')}) FROM strict),
top AS (SELECT * FROM (SELECT kind, actor, n, row_number() OVER (PARTITION BY kind ORDER BY n DESC, actor) AS rank
        FROM (SELECT kind, actor, count(*) AS n FROM pc GROUP BY ALL)) WHERE rank <= 25),
chosen AS (SELECT kind, {_KEY.format(x='actor')} AS actor, max(n) AS n FROM top GROUP BY ALL),
vocab AS (SELECT actor, arg_max(kind, CASE WHEN kind = 'organization' THEN 1 ELSE 0 END) AS kind,
                 arg_max(n, CASE WHEN kind = 'organization' THEN 1 ELSE 0 END) AS n FROM chosen GROUP BY actor),
bk AS (SELECT record_id, persons, organizations FROM strict WHERE persons IS NOT NULL AND organizations IS NOT NULL),
bi AS (
  SELECT p.record_id, p.key FROM (SELECT record_id, unnest(list_transform({sql_items('persons')},
         lambda x: {_KEY.format(x='x')})) AS key FROM bk) p JOIN chosen c ON c.kind = 'person' AND c.actor = p.key
  UNION ALL
  SELECT o.record_id, o.key FROM (SELECT record_id, unnest(list_transform({sql_items('organizations')},
         lambda x: {_KEY.format(x='x')})) AS key FROM bk) o JOIN chosen c ON c.kind = 'organization' AND c.actor = o.key
),
baskets AS (SELECT record_id, key AS actor, count(*) AS n FROM bi
            WHERE record_id IN (SELECT record_id FROM bi GROUP BY record_id HAVING count(*) >= 2) GROUP BY ALL),
edges AS (SELECT a.actor AS src, b.actor AS dst, CAST(sum(a.n * b.n) AS BIGINT) AS weight
          FROM baskets a JOIN baskets b ON a.record_id = b.record_id AND a.actor < b.actor GROUP BY ALL)"""]

ACTOR_VOCABULARY_SQL = with_ctes(*_GRAPH_CTES) + "SELECT actor, kind, n FROM vocab"

ACTOR_BASKETS_SQL = with_ctes(*_GRAPH_CTES) + "SELECT record_id, actor, n FROM baskets"

COOCCURRENCE_EDGES_SQL = with_ctes(*_GRAPH_CTES) + "SELECT src, dst, weight FROM edges"

WEIGHTED_DEGREE_SQL = with_ctes(*_GRAPH_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY degree DESC, actor) AS INTEGER) AS rank, actor, degree FROM (
  SELECT actor, CAST(sum(weight) AS BIGINT) AS degree FROM (
    SELECT src AS actor, weight FROM edges UNION ALL SELECT dst, weight FROM edges) GROUP BY actor)
ORDER BY degree DESC, actor LIMIT 30"""

GRAPH_DENSITY_SQL = with_ctes(*_GRAPH_CTES) + """
SELECT v AS nodes, e AS edges, CASE WHEN v >= 2 THEN 2.0 * e / (v * (v - 1.0)) END AS density FROM
  (SELECT count(*) AS v FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
  (SELECT count(*) AS e FROM edges)"""

CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + ",".join(_GRAPH_CTES) + """,
adj AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(s, v) AS (
  SELECT a, a FROM adj
  UNION
  SELECT reach.s, adj.b FROM reach JOIN adj ON reach.v = adj.a
)
SELECT s AS actor, min(v) AS component FROM reach GROUP BY s"""

GRAPH_DIAMETER_SQL = "WITH RECURSIVE " + ",".join(_GRAPH_CTES) + """,
adj AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
bfs(s, v, d) AS (
  SELECT DISTINCT a, a, 0 FROM adj
  UNION
  SELECT bfs.s, adj.b, bfs.d + 1 FROM bfs JOIN adj ON bfs.v = adj.a WHERE bfs.d < (SELECT count(DISTINCT a) FROM adj)
),
sp AS (SELECT s, v, min(d) AS d FROM bfs GROUP BY s, v),
comp AS (SELECT s, min(v) AS c FROM sp GROUP BY s)
SELECT CAST(max(d) AS INTEGER) AS diameter, (SELECT count(DISTINCT c) FROM comp) AS components FROM sp"""
