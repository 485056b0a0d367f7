"""Tone jobs: mention-weighted tone of the strict corpus by day and by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.operators import tone as ops
from presswatch.plans.geo import crosswalk, viewpoint_country_days
from presswatch.plans.inputs import actor_tone, strict_corpus, summed_tone
from presswatch.plans.sql_parts import (
    CROSSWALK_CTE, DOMAINS_CTE, EVENT_COUNTRIES_CTE, MENTIONS_CTE, actor_ctes, sql_day, strict_cte,
    with_ctes,
)
from presswatch.operators.corpus import TONE_COLUMNS
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, AnyCorpus


def _tone_rows(t: Tables, topic: AnyCorpus, with_source: bool = False) -> DataFrame:
    return ops.mention_tone(t.mentions, strict_corpus(t, topic, TONE_COLUMNS), with_source)


def country_tone_rows(t: Tables, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Actor-country daily mean tone joined to the crosswalk as country-days are."""
    tone = actor_tone(t, topic)
    rows = tone.where(F.col("fips").isNotNull() & F.col("day").isNotNull())
    cw = crosswalk(t).select("fips", "iso2", "country", "region")
    return rows.join(cw, "fips", "inner")


def mention_tone(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Each distinct mention with the tone of every strict record sharing its URL."""
    return _tone_rows(Tables(spark, tables_dir), topic)


def daily_median_tone(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Exact mention-weighted median tone per mention day, rounded half-even to 2 places."""
    return ops.daily_median_tone(_tone_rows(Tables(spark, tables_dir), topic))


def daily_mean_tone(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Worldwide mean tone of strict-topic mentions per mention day."""
    return ops.daily_mean_tone(summed_tone(Tables(spark, tables_dir), topic))


def tone_by_actor_country(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Mean tone per actor country and mention day."""
    return actor_tone(Tables(spark, tables_dir), topic)


def tone_by_publisher_country(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Mean tone per mention day and the article publisher's country."""
    t = Tables(spark, tables_dir)
    return ops.tone_by_publisher_country(_tone_rows(t, topic, with_source=True), t.domains)


def country_median_tone(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Per ISO2: median of its daily mean tones."""
    return ops.country_median_tone(country_tone_rows(Tables(spark, tables_dir), topic))


def tone_peaks(spark: SparkSession, tables_dir: str, high: float = -1.0, low: float = -3.5,
               topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Days of unusually positive or negative mean topic tone."""
    return ops.tone_peaks(daily_mean_tone(spark, tables_dir, topic), high, low)


def country_timeline(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Pooled share and median daily tone per country and month."""
    t = Tables(spark, tables_dir)
    return ops.country_timeline(viewpoint_country_days(t, "actor", topic), country_tone_rows(t, topic))


TONE_ROWS_CTE = f"""
mt AS (
  SELECT m.event_id, m.doc_url, m.source, {sql_day('m.mention_time')} AS day, s.record_id, s.tone,
         s.source AS record_source
  FROM m JOIN strict s ON m.doc_url = s.doc_url WHERE s.tone IS NOT NULL
)"""

_TONE_ACTOR_CTE = """
ta AS (
  SELECT ec.fips, mt.day, avg(mt.tone) AS mean_tone, count(*) AS n
  FROM mt JOIN ec ON mt.event_id = ec.event_id GROUP BY ec.fips, mt.day
)"""

_COUNTRY_TONE_CTE = """
ct AS (SELECT cw.iso2, ta.day, ta.mean_tone FROM ta JOIN cw ON ta.fips = cw.fips WHERE ta.day IS NOT NULL)"""

_BASE = [strict_cte(), MENTIONS_CTE, TONE_ROWS_CTE]

MENTION_TONE_SQL = with_ctes(*_BASE) + "SELECT event_id, doc_url, source, day, record_id, tone FROM mt"

DAILY_MEDIAN_TONE_SQL = with_ctes(*_BASE) + (
    "SELECT day, round_even(median(tone), 2) AS median_tone FROM mt WHERE day IS NOT NULL GROUP BY day")

DAILY_MEAN_TONE_SQL = with_ctes(*_BASE) + (
    "SELECT day, avg(tone) AS mean_tone, count(*) AS n FROM mt WHERE day IS NOT NULL GROUP BY day")

TONE_BY_ACTOR_COUNTRY_SQL = with_ctes(*_BASE, EVENT_COUNTRIES_CTE, _TONE_ACTOR_CTE) + "SELECT * FROM ta"

TONE_BY_PUBLISHER_COUNTRY_SQL = with_ctes(*_BASE, DOMAINS_CTE) + (
    "SELECT d.fips, d.country, mt.day, avg(mt.tone) AS mean_tone, count(*) AS n "
    "FROM mt LEFT JOIN dom d ON mt.record_source = d.domain GROUP BY ALL")

COUNTRY_MEDIAN_TONE_SQL = with_ctes(*_BASE, EVENT_COUNTRIES_CTE, _TONE_ACTOR_CTE, CROSSWALK_CTE,
                                    _COUNTRY_TONE_CTE) + (
    "SELECT iso2, median(mean_tone) AS median_tone, count(*) AS days FROM ct GROUP BY iso2")

TONE_PEAKS_SQL = with_ctes(*_BASE) + (
    "SELECT day, mean_tone, CASE WHEN mean_tone > -1 AND mean_tone <> 0 THEN 'positive' "
    "WHEN mean_tone < -3.5 THEN 'negative' END AS label "
    "FROM (SELECT day, avg(tone) AS mean_tone FROM mt WHERE day IS NOT NULL GROUP BY day) "
    "WHERE (mean_tone > -1 AND mean_tone <> 0) OR mean_tone < -3.5")

COUNTRY_TIMELINE_SQL = with_ctes(*actor_ctes(), TONE_ROWS_CTE, _TONE_ACTOR_CTE, _COUNTRY_TONE_CTE) + """
SELECT coalesce(c.iso2, t.iso2) AS iso2, coalesce(c.month, t.month) AS month, c.total_mentions, c.topic_mentions,
       CAST(c.topic_mentions AS DOUBLE) / nullif(c.total_mentions, 0) AS share, t.median_tone
FROM (SELECT iso2, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(total_mentions) AS BIGINT) AS total_mentions,
             CAST(sum(topic_mentions) AS BIGINT) AS topic_mentions FROM enr GROUP BY ALL) c
FULL JOIN (SELECT iso2, CAST(date_trunc('month', day) AS DATE) AS month, median(mean_tone) AS median_tone
           FROM ct GROUP BY ALL) t ON c.iso2 = t.iso2 AND c.month = t.month"""
