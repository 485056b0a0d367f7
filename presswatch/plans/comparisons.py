"""Comparison jobs: topics, regions' media, peak days' events and countries against their own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswatch.operators import comparisons as ops
from presswatch.plans.actors import peak_days
from presswatch.plans.geo import crosswalk, viewpoint_country_days
from presswatch.plans.inputs import topic_urls
from presswatch.plans.sql_parts import (
    CROSSWALK_CTE, DOMAINS_CTE, EVENT_COUNTRIES_CTE, FLAGGED_CTE, MENTIONS_CTE, TOPIC_URLS_CTE, actor_ctes, sql_day,
    sql_lead, sql_list, strict_cte, with_ctes,
)
from presswatch.plans.tone import TONE_ROWS_CTE
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, AnyCorpus


def compare_topics(spark: SparkSession, tables_dir: str, topics: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Monthly share and tone of several topics side by side; by default, of each environment theme."""
    t = Tables(spark, tables_dir)
    return ops.compare_topics(t.mentions, t.gkg, topics or {key: (key,) for key in ENVIRONMENT.keys}, ENVIRONMENT.lead)


def region_attention(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """How each region's media divide their attention to the topic among countries."""
    t = Tables(spark, tables_dir)
    return ops.region_attention(t.mentions, t.events, topic_urls(t, topic), t.domains, crosswalk(t))


def peak_day_events(spark: SparkSession, tables_dir: str, k: int = 20, days_from: str = "tone",
                    threshold: float = 0.3, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """What happened on each peak day: the events that its topic articles mention most."""
    t = Tables(spark, tables_dir)
    peaks = peak_days(spark, tables_dir, days_from, threshold, topic)
    return ops.peak_day_events(t.mentions, t.events, topic_urls(t, topic), peaks, k)


def country_share_anomalies(spark: SparkSession, tables_dir: str, k: float = 3, window: int = 30,
                            topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Per country, the days whose topic share departs from its own rolling median."""
    return ops.share_anomalies(viewpoint_country_days(Tables(spark, tables_dir), "actor", topic), k, window)


COMPARE_TOPICS_SQL = with_ctes(strict_cte(), MENTIONS_CTE) + f""",
mm AS (SELECT doc_url, CAST(date_trunc('month', {sql_day('mention_time')}) AS DATE) AS month FROM m
       WHERE {sql_day('mention_time')} IS NOT NULL),
topics AS (SELECT unnest({sql_list(ENVIRONMENT.keys)}) AS topic),
rec AS (SELECT topic, doc_url, tone FROM strict, topics WHERE list_contains({sql_lead('themes', 5)}, topic)),
total AS (SELECT month, count(doc_url) AS total_mentions FROM mm GROUP BY month),
hit AS (SELECT topic, month, count(*) AS topic_mentions
        FROM mm JOIN (SELECT DISTINCT topic, doc_url FROM rec) USING (doc_url) GROUP BY ALL),
toned AS (SELECT topic, month, avg(tone) AS mean_tone FROM mm JOIN rec USING (doc_url) GROUP BY ALL)
SELECT topic, month, total_mentions, coalesce(topic_mentions, 0) AS topic_mentions,
       coalesce(topic_mentions, 0) / nullif(total_mentions, 0) AS share, mean_tone
FROM topics CROSS JOIN total LEFT JOIN hit USING (topic, month) LEFT JOIN toned USING (topic, month)"""

REGION_ATTENTION_SQL = with_ctes(strict_cte(), MENTIONS_CTE, TOPIC_URLS_CTE, EVENT_COUNTRIES_CTE, DOMAINS_CTE,
                                 CROSSWALK_CTE) + """,
numbered AS (SELECT row_number() OVER () AS id, * FROM m),
reached AS (SELECT DISTINCT n.id, n.doc_url, p.region AS publisher_region, c.iso2
            FROM numbered n JOIN dom d ON n.source = d.domain JOIN cw p ON d.fips = p.fips
            JOIN ec ON n.event_id = ec.event_id JOIN cw c ON ec.fips = c.fips),
pairs AS (SELECT publisher_region, iso2, count(r.doc_url) AS total_mentions, count(u.doc_url) AS topic_mentions
          FROM reached r LEFT JOIN urls u ON r.doc_url = u.doc_url GROUP BY ALL)
SELECT *, topic_mentions / nullif(total_mentions, 0) AS share,
       topic_mentions / nullif(sum(topic_mentions) OVER (PARTITION BY publisher_region), 0) AS attention FROM pairs"""

PEAK_DAY_EVENTS_SQL = with_ctes(strict_cte(), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE, TONE_ROWS_CTE) + f""",
peaks AS (SELECT day, CASE WHEN avg(tone) < -3.5 THEN 'negative' ELSE 'positive' END AS label FROM mt
          WHERE day IS NOT NULL GROUP BY day HAVING avg(tone) < -3.5 OR (avg(tone) > -1 AND avg(tone) <> 0)),
ev AS (SELECT DISTINCT event_id, CAST(CASE WHEN regexp_full_match(event_day, '[0-9]{{8}}')
       THEN try_strptime(event_day, '%Y%m%d') END AS DATE) AS event_day, actor1_name, actor2_name,
       action_geo_fullname, source_url FROM event_records),
counted AS (SELECT p.day, p.label, f.event_id, count(*) AS topic_mentions, count(DISTINCT f.source) AS sources
            FROM flagged f JOIN peaks p ON {sql_day('f.mention_time')} = p.day
            WHERE f.is_topic AND f.event_id IN (SELECT event_id FROM ev) GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY topic_mentions DESC, event_id) AS INTEGER) AS rank
           FROM counted)
SELECT day, label, rank, event_id, topic_mentions, sources, event_day, actor1_name, actor2_name, action_geo_fullname,
       source_url FROM ranked JOIN ev USING (event_id) WHERE rank <= 20"""

COUNTRY_SHARE_ANOMALIES_SQL = with_ctes(*actor_ctes()) + """,
days AS (SELECT iso2, day, CAST(sum(total_mentions) AS BIGINT) AS total_mentions,
                CAST(sum(topic_mentions) AS DOUBLE) / sum(total_mentions) AS share
         FROM enr GROUP BY ALL HAVING sum(total_mentions) > 0),
windows AS (SELECT d.iso2, d.day, d.total_mentions, d.share, median(w.share) AS median_share, list(w.share) AS shares
            FROM days d JOIN days w ON d.iso2 = w.iso2 AND w.day BETWEEN d.day - 29 AND d.day GROUP BY ALL),
judged AS (SELECT iso2, day, total_mentions, share, median_share,
                  list_median(list_transform(shares, lambda s: abs(s - median_share))) AS deviation FROM windows)
SELECT * FROM judged WHERE abs(share - median_share) - 3 * deviation > 1e-9"""
