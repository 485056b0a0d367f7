"""Coverage jobs: mention counts and topic share by actor country, publisher and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswatch.operators import coverage as ops
from presswatch.operators import mention_store as store
from presswatch.plans.inputs import actor_coverage, publisher_coverage, strict_corpus, topic_urls
from presswatch.plans.sql_parts import (
    COV_ACTOR_CTE, COV_PUBLISHER_CTE, DOMAINS_CTE, EVENT_COUNTRIES_CTE, FLAGGED_CTE, MENTIONS_CTE,
    TOPIC_URLS_CTE, sql_day, sql_time, strict_cte, with_ctes,
)
from presswatch.session import scratch_path
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, AnyCorpus, StoredCorpus, StoredMentions, Topic


def event_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of actor geo country codes of each event (null is a value)."""
    return ops.event_countries(Tables(spark, tables_dir).events)


def attributed_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct mention once per actor country of its event."""
    t = Tables(spark, tables_dir)
    return ops.attributed_mentions(t.mentions, t.events)


def flag_topic_mentions(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Each distinct mention marked topic or not by its article URL."""
    t = Tables(spark, tables_dir)
    return ops.flag_topic_mentions(t.mentions, topic_urls(t, topic))


def locate_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct mention with the publisher country of its own source."""
    t = Tables(spark, tables_dir)
    return ops.locate_mentions(t.mentions, t.domains)


def coverage_by_actor_country(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """All and topic mentions per actor country and mention day, with the share."""
    return actor_coverage(Tables(spark, tables_dir), topic)


def coverage_by_publisher_country(spark: SparkSession, tables_dir: str,
                                  topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """All and topic mentions per publisher country and mention day, with the share."""
    return publisher_coverage(Tables(spark, tables_dir), topic)


def overall_topic_share(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """The share of all mentions over the whole period whose article is in the strict corpus."""
    t = Tables(spark, tables_dir)
    if isinstance(topic, StoredMentions):
        return ops.share_of_all(store.read_store(spark, topic.path))
    return ops.overall_topic_share(t.mentions, topic_urls(t, topic))


def mention_store(spark: SparkSession, tables_dir: str, topic: Topic | StoredCorpus = ENVIRONMENT,
                  target: str | None = None) -> DataFrame:
    """Store every mention with its topic flag, article tone and event countries, and return the store.

    ``target`` may hold a store of earlier mentions; the new ones are added.  Jobs
    take ``StoredMentions(target)`` as their topic and then work none of this out again.
    """
    t, target = Tables(spark, tables_dir), target or scratch_path(spark, "mentions")
    store.add_mentions(t.mentions, t.events, strict_corpus(t, topic, ("record_id", "doc_url", "tone")), target)
    return store.read_store(spark, target).select(
        "event_id", "mention_ts", "source", "doc_url", "is_topic", "tone_count", "tone_sum", "actor_countries")


EVENT_COUNTRIES_SQL = with_ctes(EVENT_COUNTRIES_CTE) + "SELECT * FROM ec"

ATTRIBUTED_MENTIONS_SQL = with_ctes(MENTIONS_CTE, EVENT_COUNTRIES_CTE) + (
    f"SELECT m.event_id, m.doc_url, {sql_day('m.mention_time')} AS day, ec.fips "
    "FROM m JOIN ec ON m.event_id = ec.event_id"
)

FLAG_TOPIC_MENTIONS_SQL = with_ctes(strict_cte(), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE) + (
    "SELECT event_id, doc_url, mention_time, source, is_topic FROM flagged"
)

LOCATE_MENTIONS_SQL = with_ctes(MENTIONS_CTE, DOMAINS_CTE) + (
    "SELECT m.event_id, m.doc_url, m.source, m.mention_time, d.fips, d.country "
    "FROM m LEFT JOIN dom d ON m.source = d.domain"
)

COVERAGE_BY_ACTOR_COUNTRY_SQL = with_ctes(
    strict_cte(), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE, EVENT_COUNTRIES_CTE, COV_ACTOR_CTE) + "SELECT * FROM cov"

COVERAGE_BY_PUBLISHER_COUNTRY_SQL = with_ctes(
    strict_cte(), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE, DOMAINS_CTE, COV_PUBLISHER_CTE
) + "SELECT fips, country, day, total_mentions, topic_mentions, share FROM covp"

OVERALL_TOPIC_SHARE_SQL = with_ctes(strict_cte(), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE) + (
    "SELECT CAST(count(doc_url) AS BIGINT) AS total_mentions, "
    "CAST(count(*) FILTER (WHERE is_topic) AS BIGINT) AS topic_mentions, "
    "CAST(count(*) FILTER (WHERE is_topic) AS DOUBLE) / nullif(count(doc_url), 0) AS share FROM flagged"
)

MENTION_STORE_SQL = with_ctes(strict_cte(), MENTIONS_CTE, EVENT_COUNTRIES_CTE) + f""",
articles AS (SELECT doc_url, count(tone) AS tone_count, sum(tone) AS tone_sum FROM strict
             WHERE doc_url IS NOT NULL GROUP BY doc_url),
countries AS (SELECT event_id, list(fips ORDER BY fips NULLS LAST) AS actor_countries FROM ec GROUP BY event_id)
SELECT m.event_id, {sql_time('m.mention_time')} AS mention_ts, m.source, m.doc_url, a.doc_url IS NOT NULL AS is_topic,
       coalesce(a.tone_count, 0) AS tone_count, a.tone_sum, c.actor_countries
FROM m LEFT JOIN articles a ON m.doc_url = a.doc_url LEFT JOIN countries c ON m.event_id = c.event_id"""
