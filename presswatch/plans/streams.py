"""Streaming jobs run to the end of the available input, writing under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswatch.plans.actors import DAILY_TOP_ACTORS_SQL
from presswatch.plans.feeds import JUDGED_SQL
from presswatch.plans.geo import WORLD_TOPIC_SHARE_SQL
from presswatch.plans.sql_parts import EVENT_COUNTRIES_CTE, TOPIC_URLS_CTE, sql_time, strict_cte, with_ctes
from presswatch.plans.tone import DAILY_MEAN_TONE_SQL
from presswatch.session import scratch_path
from presswatch.streaming import jobs


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def ingest_feed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest arriving feed files into parsed tables and a quarantine; per-file line counts."""
    return jobs.ingest_feed_batches(spark, tables_dir, *_dirs(spark, "ingest_feed_batches"))


def stream_coverage_by_actor_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor-country coverage by event day over streamed mentions within 3 days of their event."""
    return jobs.stream_coverage_by_actor_country(spark, tables_dir, *_dirs(spark, "stream_coverage"))


def stream_world_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World daily topic share maintained over streamed mentions."""
    return jobs.stream_world_share(spark, tables_dir, *_dirs(spark, "stream_world_share"))


def stream_corpus_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict corpus table maintained by upsert over streamed documents."""
    return jobs.stream_corpus_upsert(spark, tables_dir, *_dirs(spark, "stream_corpus_upsert"))


def stream_daily_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean topic tone maintained over streamed mentions."""
    return jobs.stream_daily_tone(spark, tables_dir, *_dirs(spark, "stream_daily_tone"))


def stream_daily_top_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day actor ranks maintained over streamed documents."""
    return jobs.stream_daily_top_actors(spark, tables_dir, *_dirs(spark, "stream_daily_top_actors"))


# The streamed results equal batch results over the same input, so their
# reference SQL is the batch SQL (and, for the lateness rule, its filtered form).
STREAM_DAILY_TONE_SQL = DAILY_MEAN_TONE_SQL
STREAM_DAILY_TOP_ACTORS_SQL = DAILY_TOP_ACTORS_SQL
STREAM_WORLD_SHARE_SQL = WORLD_TOPIC_SHARE_SQL

STREAM_CORPUS_UPSERT_SQL = with_ctes(strict_cte()) + (
    "SELECT record_id, published_ts, source, doc_url, tone, topic_themes, lead_themes FROM strict")

INGEST_FEED_BATCHES_SQL = JUDGED_SQL + (
    "SELECT file_name, any_value(kind) AS feed, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM judged GROUP BY file_name")

STREAM_COVERAGE_BY_ACTOR_COUNTRY_SQL = with_ctes(strict_cte(), f"""
m AS (SELECT DISTINCT * FROM mention_records
      WHERE {sql_time('mention_time')} <= {sql_time('event_time')} + INTERVAL 3 DAY)""",
    TOPIC_URLS_CTE, EVENT_COUNTRIES_CTE) + f"""
SELECT ec.fips, CAST({sql_time('m.event_time')} AS DATE) AS day, CAST(count(m.doc_url) AS BIGINT) AS total_mentions,
       CAST(count(u.doc_url) AS BIGINT) AS topic_mentions,
       CAST(count(u.doc_url) AS DOUBLE) / nullif(count(m.doc_url), 0) AS share
FROM m LEFT JOIN urls u ON m.doc_url = u.doc_url JOIN ec ON m.event_id = ec.event_id GROUP BY ALL"""
