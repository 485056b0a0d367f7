"""Jobs on the topic's events: the stories they make up, and the countries that report them first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswatch.operators import stories as ops
from presswatch.plans.geo import crosswalk
from presswatch.plans.inputs import topic_urls
from presswatch.plans.sql_parts import (
    CROSSWALK_CTE, DOMAINS_CTE, FLAGGED_CTE, MENTIONS_CTE, TOPIC_URLS_CTE, sql_time, strict_cte, with_ctes,
)
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, AnyCorpus


def news_stories(spark: SparkSession, tables_dir: str, gap: int = 7, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """The topic's events joined into stories, so that one disaster coded as many events is seen as one."""
    t = Tables(spark, tables_dir)
    return ops.news_stories(t.mentions, t.events, topic_urls(t, topic), gap)


def first_reporters(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Which countries' media report the topic's events first, and how long the others take to follow."""
    t = Tables(spark, tables_dir)
    return ops.first_reporters(t.mentions, topic_urls(t, topic), t.domains, crosswalk(t))


_FLAGGED = [strict_cte(), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE]

# Compares all pairs of events and follows the links from every event.
NEWS_STORIES_SQL = with_ctes(*_FLAGGED).replace("WITH", "WITH RECURSIVE", 1) + """,
per_event AS (SELECT event_id, count(*) AS n FROM flagged WHERE is_topic GROUP BY event_id),
ev AS (SELECT DISTINCT event_id, action_geo_fullname AS place, nullif(actor1_name, '') AS x, nullif(actor2_name, '') AS y,
              CAST(CASE WHEN regexp_full_match(event_day, '[0-9]{8}') THEN try_strptime(event_day, '%Y%m%d') END AS DATE) AS day
       FROM event_records WHERE event_id IN (SELECT event_id FROM per_event)),
links AS (SELECT a.event_id AS a, b.event_id AS b FROM ev a JOIN ev b ON a.place = b.place AND a.place <> ''
          WHERE abs(a.day - b.day) <= 7 AND (a.x = b.x OR a.x = b.y OR a.y = b.x OR a.y = b.y)),
reach(event_id, other) AS (SELECT event_id, event_id FROM ev UNION SELECT r.event_id, l.b FROM reach r JOIN links l ON r.other = l.a),
member AS (SELECT event_id, min(other) AS story FROM reach GROUP BY event_id)
SELECT s.story, min(s.place) AS place, count(*) AS events, min(s.day) AS first_day, max(s.day) AS last_day,
       CAST(sum(s.n) AS BIGINT) AS topic_mentions, any_value(f.sources) AS sources,
       (list(s.event_id ORDER BY s.n DESC, s.event_id))[1] AS main_event
FROM (SELECT * FROM member JOIN ev USING (event_id) JOIN per_event USING (event_id)) s
JOIN (SELECT story, count(DISTINCT source) AS sources FROM member JOIN flagged USING (event_id)
      WHERE is_topic GROUP BY story) f USING (story) GROUP BY s.story"""

FIRST_REPORTERS_SQL = with_ctes(*_FLAGGED, DOMAINS_CTE, CROSSWALK_CTE) + f""",
reports AS (SELECT f.event_id, cw.iso2, min({sql_time('f.mention_time')}) AS told_at
            FROM flagged f JOIN dom d ON f.source = d.domain JOIN cw ON d.fips = cw.fips
            WHERE f.is_topic AND {sql_time('f.mention_time')} IS NOT NULL GROUP BY ALL),
told AS (SELECT event_id, min(told_at) AS first_at, count(*) AS countries FROM reports GROUP BY event_id)
SELECT iso2, count(*) AS events, count(*) FILTER (WHERE told_at = first_at) AS first_events,
       count(*) FILTER (WHERE countries = 1) AS sole_events,
       median(date_diff('second', first_at, told_at) / 3600) FILTER (WHERE told_at > first_at) AS median_delay_hours
FROM reports JOIN told USING (event_id) GROUP BY iso2"""
