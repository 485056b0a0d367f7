"""Corpus jobs: cut the document feed to a topic, and the feeds to that topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswatch.operators import corpus as ops
from presswatch.plans.sql_parts import (
    DOMAINS_CTE, MENTIONS_CTE, sql_items, sql_lead, sql_like_any, sql_list, sql_time, strict_cte,
    with_ctes,
)
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, Topic


def strict_topic_corpus(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """Documents whose leading themes include an exact topic key, with counts and tone."""
    return ops.strict_corpus(Tables(spark, tables_dir).gkg, topic)


def theme_scores(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """Per strict document: exact topic keys and all themes among the leading ones."""
    return ops.theme_scores(Tables(spark, tables_dir).gkg, topic)


def theme_matrix(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """One count column per topic key over each document's whole theme list."""
    return ops.theme_matrix(Tables(spark, tables_dir).gkg, topic)


def broad_topic_docs(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """Documents whose whole theme text matches a broad topic pattern."""
    return ops.broad_topic_docs(Tables(spark, tables_dir).gkg, topic)


def leading_topic_docs(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """Documents whose leading themes match a broad topic pattern."""
    return ops.leading_topic_docs(Tables(spark, tables_dir).gkg, topic)


def corpus_funnel(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """Distinct documents at each stage: all, broad, leading, strict, and the strict share."""
    return ops.corpus_funnel(Tables(spark, tables_dir).gkg, topic)


def locate_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its publisher's country by source name."""
    t = Tables(spark, tables_dir)
    return ops.locate_docs(t.gkg, t.domains)


def build_topic_corpus(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """The located broad-topic documents (the first of the three stored corpus tables)."""
    t = Tables(spark, tables_dir)
    return ops.located_broad_corpus(t.gkg, t.domains, topic)


def topic_mentions(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """Mentions whose article is in the broad corpus, with the article publisher's country."""
    t = Tables(spark, tables_dir)
    return ops.topic_mentions(t.mentions, ops.located_broad_urls(t.gkg, t.domains, topic))


def topic_events(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """Events with at least one topic mention."""
    t = Tables(spark, tables_dir)
    return ops.topic_events(t.events, ops.topic_event_ids(t.mentions, t.gkg, topic))


def publisher_topic_share(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """Per publisher host: its articles, its strict-topic articles and their share, with its country."""
    t = Tables(spark, tables_dir)
    return ops.publisher_topic_share(t.gkg, t.domains, topic)


def related_themes(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """The themes that go with the topic more often than chance, to see which keys its definition lacks."""
    return ops.related_themes(Tables(spark, tables_dir).gkg, topic)


STRICT_TOPIC_CORPUS_SQL = with_ctes(strict_cte()) + "SELECT * FROM strict"

THEME_SCORES_SQL = with_ctes(strict_cte()) + "SELECT record_id, topic_themes, lead_themes FROM strict"

THEME_MATRIX_SQL = (
    "WITH t AS (SELECT record_id, list_filter(string_split(themes, ';'), lambda x: x <> '') AS tok "
    "FROM (SELECT DISTINCT * FROM gkg_records))\nSELECT record_id, "
    + ", ".join(
        f"CAST(nullif(len(list_filter(tok, lambda x: x = '{k}')), 0) AS BIGINT) AS {k.lower()}"
        for k in ENVIRONMENT.keys)
    + f"\nFROM t WHERE len(list_filter(tok, lambda x: list_contains({sql_list(ENVIRONMENT.keys)}, x))) > 0"
)

BROAD_TOPIC_DOCS_SQL = (
    "SELECT DISTINCT record_id, doc_url, themes FROM gkg_records WHERE "
    + sql_like_any("themes", ENVIRONMENT)
)

LEADING_TOPIC_DOCS_SQL = (
    "SELECT DISTINCT record_id, doc_url, themes FROM gkg_records WHERE "
    f"len(list_filter({sql_lead('themes', 5)}, lambda t: {sql_like_any('t', ENVIRONMENT)})) > 0"
)

CORPUS_FUNNEL_SQL = (
    "WITH g AS (SELECT DISTINCT * FROM gkg_records), f AS (SELECT record_id, "
    f"coalesce({sql_like_any('themes', ENVIRONMENT)}, false) AS b, "
    f"coalesce(len(list_filter({sql_lead('themes', 5)}, lambda t: {sql_like_any('t', ENVIRONMENT)})) > 0, false) AS l, "
    f"coalesce(len(list_filter({sql_lead('themes', 5)}, lambda t: list_contains({sql_list(ENVIRONMENT.keys)}, t))) > 0, false) AS s "
    "FROM g)\n"
    "SELECT count(*) AS records, count(*) FILTER (WHERE b) AS broad, count(*) FILTER (WHERE l) AS leading, "
    "count(*) FILTER (WHERE s) AS strict, count(*) FILTER (WHERE s) / count(*) AS strict_share FROM f"
)

LOCATE_DOCS_SQL = with_ctes(DOMAINS_CTE) + (
    "SELECT r.record_id, r.source, d.fips, d.country "
    "FROM (SELECT DISTINCT record_id, source FROM gkg_records) r LEFT JOIN dom d ON r.source = d.domain"
)

_LOCATED_BROAD = (
    "located AS (SELECT r.record_id, " + sql_time("r.published_at") + " AS published_ts, r.source, r.doc_url, "
    "r.themes, r.persons, r.organizations, r.locations, r.tone_raw, d.fips, d.country "
    "FROM (SELECT DISTINCT record_id, published_at, source, doc_url, themes, persons, organizations, "
    "locations, tone_raw FROM gkg_records WHERE " + sql_like_any("themes", ENVIRONMENT) + ") r "
    "LEFT JOIN dom d ON r.source = d.domain)"
)

BUILD_TOPIC_CORPUS_SQL = with_ctes(DOMAINS_CTE, _LOCATED_BROAD) + "SELECT * FROM located"

_TOPIC_MENTIONS = (
    "tm AS (SELECT m.event_id, " + sql_time("m.event_time") + " AS event_ts, "
    + sql_time("m.mention_time") + " AS mention_ts, m.source, m.doc_url, m.sentence_id, m.doc_tone, "
    "t.fips, t.country FROM m JOIN (SELECT DISTINCT doc_url, fips, country FROM located "
    "WHERE doc_url IS NOT NULL) t ON m.doc_url = t.doc_url)"
)

TOPIC_MENTIONS_SQL = with_ctes(DOMAINS_CTE, _LOCATED_BROAD, MENTIONS_CTE, _TOPIC_MENTIONS) + "SELECT * FROM tm"

TOPIC_EVENTS_SQL = with_ctes(DOMAINS_CTE, _LOCATED_BROAD, MENTIONS_CTE, _TOPIC_MENTIONS) + (
    "SELECT DISTINCT event_id, CAST(CASE WHEN regexp_full_match(event_day, '[0-9]{8}') "
    "THEN try_strptime(event_day, '%Y%m%d') END AS DATE) AS event_day, actor1_name, actor1_type1, "
    "actor2_name, actor2_type1, actor1_geo_country, actor2_geo_country, event_code, avg_tone "
    "FROM event_records WHERE event_id IN (SELECT event_id FROM tm)"
)

PUBLISHER_TOPIC_SHARE_SQL = with_ctes(DOMAINS_CTE) + (
    "SELECT p.source, d.fips, d.country, p.documents, p.topic_documents, "
    "CAST(p.topic_documents AS DOUBLE) / nullif(p.documents, 0) AS share FROM ("
    "SELECT source, count(*) AS documents, count(*) FILTER (WHERE s) AS topic_documents FROM ("
    "SELECT DISTINCT record_id, source, coalesce(len(list_filter(" + sql_lead('themes', 5)
    + ", lambda t: list_contains(" + sql_list(ENVIRONMENT.keys) + ", t))) > 0, false) AS s FROM gkg_records) "
    "GROUP BY source) p LEFT JOIN dom d ON p.source = d.domain"
)

RELATED_THEMES_SQL = with_ctes(strict_cte()) + f""",
records AS (SELECT record_id, list_distinct({sql_items('themes')}) AS tokens, record_id IN (SELECT record_id FROM strict) AS hit
            FROM (SELECT DISTINCT record_id, themes FROM gkg_records) WHERE len({sql_items('themes')}) > 0),
usual AS (SELECT count(*) FILTER (WHERE hit) / count(*) AS part FROM records)
SELECT theme, count(*) AS documents, count(*) FILTER (WHERE hit) AS topic_documents,
       count(*) FILTER (WHERE hit) / count(*) / nullif((SELECT part FROM usual), 0) AS lift
FROM (SELECT unnest(tokens) AS theme, hit FROM records) WHERE NOT list_contains({sql_list(ENVIRONMENT.keys)}, theme)
GROUP BY theme"""
