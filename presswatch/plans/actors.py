"""Actor jobs: rankings of persons, organizations and places in the strict corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.operators import actors as ops
from presswatch.plans.corpus import TOPIC_EVENTS_SQL, topic_events
from presswatch.plans.geo import share_peaks
from presswatch.operators import name_search
from presswatch.plans.inputs import strict_corpus
from presswatch.plans.sql_parts import MENTIONS_CTE, sql_items, strict_cte, with_ctes
from presswatch.plans.tone import TONE_ROWS_CTE, tone_peaks
from presswatch.operators.corpus import ACTOR_COLUMNS
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, AnyCorpus, Topic


def _corpus(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    return strict_corpus(Tables(spark, tables_dir), topic, ACTOR_COLUMNS)


def actor_counts(spark: SparkSession, tables_dir: str, kinds=("person", "organization", "location"),
                 topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """How often each person, organization or raw location record is named."""
    return ops.actor_counts(_corpus(spark, tables_dir, topic), kinds)


def top_actors(spark: SparkSession, tables_dir: str, k: int = 10000, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """The top k actors of each kind, ranked by count then name."""
    return ops.top_actors(ops.actor_counts(_corpus(spark, tables_dir, topic)), k)


def daily_actor_counts(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Actor occurrences per publication day."""
    return ops.daily_actor_counts(_corpus(spark, tables_dir, topic))


def daily_top_actors(spark: SparkSession, tables_dir: str, max_rank: int = 99,
                     topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Per day and kind, the actors ranked at most max_rank, ties kept."""
    return ops.daily_top_actors(ops.daily_actor_counts(_corpus(spark, tables_dir, topic)), max_rank)


def country_name_counts(spark: SparkSession, tables_dir: str, by_day: bool = False,
                        topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Country-type location records counted by name."""
    return ops.country_name_counts(_corpus(spark, tables_dir, topic), by_day).select("name", "day", "n")


def city_counts(spark: SparkSession, tables_dir: str, by_day: bool = False,
                        topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """City-type location records counted by city name."""
    return ops.city_counts(_corpus(spark, tables_dir, topic), by_day).select("city", "day", "n")


def actor_digest(spark: SparkSession, tables_dir: str, k: int = 20, day=None,
                 topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Top k persons, organizations, countries and cities (the word-cloud data)."""
    return ops.actor_digest(_corpus(spark, tables_dir, topic), k, day)


def peak_days(spark: SparkSession, tables_dir: str, days_from: str = "tone", threshold: float = 0.3,
              topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """(day, label) of the days of unusual topic tone, or of those whose world topic share exceeds ``threshold``."""
    if days_from == "tone":
        return tone_peaks(spark, tables_dir, topic=topic).select("day", "label")
    if days_from == "share":
        return share_peaks(spark, tables_dir, threshold, topic).select("day", F.lit("share").alias("label"))
    raise ValueError("days_from must be 'tone' or 'share'")


def peak_day_actors(spark: SparkSession, tables_dir: str, k: int = 20, days_from: str = "tone",
                    threshold: float = 0.3, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """The top actors and places of each tone-peak (or share-peak) day."""
    peaks = peak_days(spark, tables_dir, days_from, threshold, topic)
    return ops.peak_day_actors(_corpus(spark, tables_dir, topic), peaks, k)


def event_actor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances of event actors as first or second actor, by role group."""
    return ops.event_actor_counts(Tables(spark, tables_dir).events)


def top_event_actors(spark: SparkSession, tables_dir: str, k: int = 20, topic: Topic = ENVIRONMENT) -> DataFrame:
    """The main actors of topic-related events, overall and per role."""
    return ops.top_event_actors(topic_events(spark, tables_dir, topic), k)


def event_actors_in_articles(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Every actor of the event feed looked up in the topic's articles, to connect the two feeds' notions of an actor."""
    t = Tables(spark, tables_dir)
    corpus = strict_corpus(t, topic, ("record_id", "doc_url", "persons", "organizations"))
    return name_search.event_actors_in_articles(t.events, t.mentions, corpus)


def watchlist_names(top: DataFrame, k: int = 50) -> list[str]:
    """The first k persons and first k organizations of a top-actor ranking (a bounded list)."""
    rows = top.where(F.col("kind").isin("person", "organization") & (F.col("rank") <= k)).select("actor").collect()
    return sorted({r["actor"] for r in rows})


def watchlist_documents(spark: SparkSession, tables_dir: str, k: int = 50, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Strict records naming any top-k person or organization, matched by substring."""
    corpus = _corpus(spark, tables_dir, topic)
    names = watchlist_names(ops.top_actors(ops.actor_counts(corpus, ("person", "organization")), k), k)
    return ops.watchlist_filter(corpus, names).select("record_id", "doc_url", "persons", "organizations")


_PAIRS = f"""
pairs AS (
  SELECT 'person' AS kind, unnest({sql_items('persons')}) AS actor, CAST(published_ts AS DATE) AS day FROM strict
  UNION ALL
  SELECT 'organization', unnest({sql_items('organizations')}), CAST(published_ts AS DATE) FROM strict
  UNION ALL
  SELECT 'location', unnest({sql_items('locations')}), CAST(published_ts AS DATE) FROM strict
),
locs AS (
  SELECT CAST(published_ts AS DATE) AS day, unnest({sql_items('locations')}) AS rec FROM strict
)"""

_COUNTS = "SELECT kind, actor, count(*) AS n FROM pairs GROUP BY ALL"

ACTOR_COUNTS_SQL = with_ctes(strict_cte(), _PAIRS) + _COUNTS

TOP_ACTORS_SQL = with_ctes(strict_cte(), _PAIRS) + (
    "SELECT kind, CAST(rank AS INTEGER) AS rank, actor, n FROM ("
    "SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC, actor) AS rank "
    f"FROM ({_COUNTS})) WHERE rank <= 10000")

_DAILY = "SELECT kind, day, actor, count(*) AS n FROM pairs WHERE day IS NOT NULL GROUP BY ALL"

DAILY_ACTOR_COUNTS_SQL = with_ctes(strict_cte(), _PAIRS) + _DAILY

DAILY_TOP_ACTORS_SQL = with_ctes(strict_cte(), _PAIRS) + (
    "SELECT kind, day, actor, n, CAST(rank AS INTEGER) AS rank FROM ("
    f"SELECT *, rank() OVER (PARTITION BY kind, day ORDER BY n DESC) AS rank FROM ({_DAILY})) WHERE rank <= 99")

COUNTRY_NAME_COUNTS_SQL = with_ctes(strict_cte(), _PAIRS) + (
    "SELECT split_part(rec, '#', 2) AS name, CAST(NULL AS DATE) AS day, count(*) AS n FROM locs "
    "WHERE split_part(rec, '#', 1) = '1' GROUP BY 1")

CITY_COUNTS_SQL = with_ctes(strict_cte(), _PAIRS) + (
    "SELECT split_part(split_part(rec, '#', 2), ',', 1) AS city, CAST(NULL AS DATE) AS day, count(*) AS n "
    "FROM locs WHERE split_part(rec, '#', 1) IN ('3', '4') GROUP BY 1")

ACTOR_DIGEST_SQL = with_ctes(strict_cte(), _PAIRS) + """,
dc AS (
  SELECT kind, actor, count(*) AS n FROM pairs WHERE kind IN ('person', 'organization') GROUP BY ALL
  UNION ALL
  SELECT 'country', split_part(rec, '#', 2), count(*) FROM locs WHERE split_part(rec, '#', 1) = '1' GROUP BY 2
  UNION ALL
  SELECT 'city', split_part(split_part(rec, '#', 2), ',', 1), count(*) FROM locs
  WHERE split_part(rec, '#', 1) IN ('3', '4') GROUP BY 2
)
SELECT kind, CAST(rank AS INTEGER) AS rank, actor, n FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC, actor) AS rank FROM dc) WHERE rank <= 20"""

EVENT_ACTOR_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM event_records),
p AS (SELECT actor1_name AS actor, actor1_type1 AS t FROM ev UNION ALL SELECT actor2_name, actor2_type1 FROM ev)
SELECT actor, CASE WHEN t IS NULL THEN 'none' WHEN t = 'ELI' THEN 'elite' WHEN t = 'BUS' THEN 'business'
       ELSE 'other' END AS role, count(*) AS n
FROM p WHERE actor IS NOT NULL GROUP BY ALL"""

TOP_EVENT_ACTORS_SQL = f"""
WITH ev AS ({TOPIC_EVENTS_SQL}),
sides AS (SELECT actor1_name AS actor, actor1_type1 AS type FROM ev UNION ALL SELECT actor2_name, actor2_type1 FROM ev),
roles AS (SELECT 'all' AS role, actor FROM sides
          UNION ALL SELECT 'elite', actor FROM sides WHERE type = 'ELI'
          UNION ALL SELECT 'business', actor FROM sides WHERE type = 'BUS'
          UNION ALL SELECT 'none', actor FROM sides WHERE type IS NULL),
ranked AS (SELECT role, actor, count(*) AS n, row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, actor) AS rank
           FROM roles WHERE actor IS NOT NULL GROUP BY role, actor)
SELECT role, CAST(rank AS INTEGER) AS rank, actor, n FROM ranked WHERE rank <= 20"""

WATCHLIST_DOCUMENTS_SQL = with_ctes(strict_cte(), _PAIRS) + """,
wl AS (SELECT actor FROM (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC, actor) AS rank
       FROM (SELECT kind, actor, count(*) AS n FROM pairs WHERE kind IN ('person', 'organization') GROUP BY ALL))
       WHERE rank <= 50)
SELECT record_id, doc_url, persons, organizations FROM strict s
WHERE EXISTS (SELECT 1 FROM wl WHERE contains(s.persons, wl.actor) OR contains(s.organizations, wl.actor))"""

PEAK_DAY_ACTORS_SQL = with_ctes(strict_cte(), _PAIRS, MENTIONS_CTE, TONE_ROWS_CTE) + """,
daily AS (SELECT day, avg(tone) AS mean_tone FROM mt WHERE day IS NOT NULL GROUP BY day),
peaks AS (SELECT day, CASE WHEN mean_tone > -1 AND mean_tone <> 0 THEN 'positive' ELSE 'negative' END AS label
          FROM daily WHERE (mean_tone > -1 AND mean_tone <> 0) OR mean_tone < -3.5),
dc AS (
  SELECT kind, actor, day, count(*) AS n FROM pairs WHERE kind IN ('person', 'organization') AND day IS NOT NULL
  GROUP BY ALL
  UNION ALL
  SELECT 'country', split_part(rec, '#', 2), day, count(*) FROM locs
  WHERE split_part(rec, '#', 1) = '1' AND day IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'city', split_part(split_part(rec, '#', 2), ',', 1), day, count(*) FROM locs
  WHERE split_part(rec, '#', 1) IN ('3', '4') AND day IS NOT NULL GROUP BY 2, 3
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, kind ORDER BY n DESC, actor) AS rank
           FROM dc WHERE day IN (SELECT day FROM peaks))
SELECT r.day, p.label, r.kind, CAST(r.rank AS INTEGER) AS rank, r.actor, r.n
FROM ranked r JOIN peaks p ON r.day = p.day WHERE r.rank <= 20"""

# Compares every name with every article.
EVENT_ACTORS_IN_ARTICLES_SQL = with_ctes(strict_cte()) + """,
named AS (SELECT DISTINCT event_id, lower(unnest([actor1_name, actor2_name])) AS actor FROM event_records),
names AS (SELECT actor, count(*) AS events FROM named WHERE actor <> '' GROUP BY actor),
reported AS (SELECT DISTINCT actor, doc_url, true AS reports FROM named JOIN mention_records USING (event_id)),
found AS (SELECT actor, record_id, doc_url FROM names JOIN strict
          ON contains(lower(persons), actor) OR contains(lower(organizations), actor))
SELECT n.actor, n.events, count(f.record_id) AS documents, count(r.reports) AS confirmed
FROM names n LEFT JOIN found f ON n.actor = f.actor LEFT JOIN reported r ON f.actor = r.actor AND f.doc_url = r.doc_url
GROUP BY ALL"""
