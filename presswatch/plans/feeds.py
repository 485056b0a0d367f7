"""Feed-loading jobs over raw feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswatch.plans.coverage import coverage_by_actor_country
from presswatch.session import scratch_path
from presswatch.sources import feeds as ops
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, Topic


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.judge_lines(Tables(spark, tables_dir).feed_lines)


def load_gkg_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed document records from raw 27-field document-feed lines."""
    return ops.parse_gkg(_judged(spark, tables_dir))


def load_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event records from raw 61-field event-feed lines."""
    return ops.parse_events(_judged(spark, tables_dir))


def load_mention_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed mention records from raw 16-field mention-feed lines."""
    return ops.parse_mentions(_judged(spark, tables_dir))


def feed_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw lines per file and reason."""
    return ops.quarantine_summary(_judged(spark, tables_dir))


def raw_feeds_to_coverage(spark: SparkSession, tables_dir: str, topic: Topic = ENVIRONMENT) -> DataFrame:
    """From raw feed lines straight to the topic's share of mentions per actor country and day."""
    written = ops.write_tables(_judged(spark, tables_dir), scratch_path(spark, "raw_feeds_to_coverage"))
    return coverage_by_actor_country(spark, written, topic)


def daily_feed_update(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge delivered feed lines into the tables in folder ``target`` (new if not given); what each day brought."""
    return ops.merge_feed_days(_judged(spark, tables_dir), target or scratch_path(spark, "daily_feed_update"))


_JUDGED_SQL = r"""
WITH j0 AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS clean,
         CASE WHEN suffix(file_name, '.gkg.csv') THEN 'gkg' WHEN suffix(file_name, '.export.CSV') THEN 'export'
              WHEN suffix(file_name, '.mentions.CSV') THEN 'mentions' END AS kind
  FROM feed_lines
),
j AS (
  SELECT *, string_split(clean, chr(9)) AS f,
         CASE kind WHEN 'gkg' THEN 27 WHEN 'export' THEN 61 WHEN 'mentions' THEN 16 END AS expected FROM j0
),
judged AS (
  SELECT file_name, line_no, kind, f,
    CASE WHEN kind IS NULL THEN 'unknown_feed' WHEN clean = '' THEN 'blank'
         WHEN len(f) <> expected THEN 'field_count'
         WHEN kind = 'export' AND NOT (INTS_EXPORT AND DECS_EXPORT) THEN 'bad_number'
         WHEN kind = 'mentions' AND NOT (INTS_MENTIONS AND DECS_MENTIONS) THEN 'bad_number' END AS reason
  FROM j
)
"""


def _checks(positions, pattern, cast):
    if not positions:
        return "true"
    return "(" + " AND ".join(
        f"(f[{p + 1}] = '' OR (regexp_full_match(f[{p + 1}], '{pattern}') AND TRY_CAST(f[{p + 1}] AS {cast}) IS NOT NULL))"
        for p in positions) + ")"


JUDGED_SQL = (_JUDGED_SQL
              .replace("INTS_EXPORT", _checks(ops.INTEGER_FIELDS["export"], r"[+-]?[0-9]+", "BIGINT"))
              .replace("DECS_EXPORT", _checks(ops.DECIMAL_FIELDS["export"], r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", "DOUBLE"))
              .replace("INTS_MENTIONS", _checks(ops.INTEGER_FIELDS["mentions"], r"[+-]?[0-9]+", "BIGINT"))
              .replace("DECS_MENTIONS", _checks(ops.DECIMAL_FIELDS["mentions"], r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", "DOUBLE")))


def _t(p: int) -> str:
    return f"nullif(f[{p + 1}], '')"


def _ts(p: int) -> str:
    return (f"CASE WHEN regexp_full_match({_t(p)}, '[0-9]{{14}}') THEN try_strptime({_t(p)}, '%Y%m%d%H%M%S') END")


LOAD_GKG_FEED_SQL = JUDGED_SQL + (
    f"SELECT file_name, line_no, {_t(0)} AS record_id, {_t(1)} AS published_at, {_ts(1)} AS published_ts, "
    f"{_t(3)} AS source, {_t(4)} AS doc_url, {_t(5)} AS counts, {_t(7)} AS themes, {_t(9)} AS locations, "
    f"{_t(11)} AS persons, {_t(13)} AS organizations, {_t(15)} AS tone_raw "
    "FROM judged WHERE kind = 'gkg' AND reason IS NULL")

LOAD_EVENT_FEED_SQL = JUDGED_SQL + (
    f"SELECT file_name, line_no, CAST({_t(0)} AS BIGINT) AS event_id, "
    f"CAST(CASE WHEN regexp_full_match({_t(1)}, '[0-9]{{8}}') THEN try_strptime({_t(1)}, '%Y%m%d') END AS DATE) AS event_day, "
    f"{_t(6)} AS actor1_name, {_t(12)} AS actor1_type1, {_t(16)} AS actor2_name, {_t(22)} AS actor2_type1, "
    f"{_t(26)} AS event_code, CAST({_t(30)} AS DOUBLE) AS goldstein, CAST({_t(31)} AS BIGINT) AS num_mentions, "
    f"CAST({_t(34)} AS DOUBLE) AS avg_tone, {_t(37)} AS actor1_geo_country, {_t(45)} AS actor2_geo_country, "
    f"{_t(53)} AS action_geo_country, CAST({_t(59)} AS BIGINT) AS date_added "
    "FROM judged WHERE kind = 'export' AND reason IS NULL")

LOAD_MENTION_FEED_SQL = JUDGED_SQL + (
    f"SELECT file_name, line_no, CAST({_t(0)} AS BIGINT) AS event_id, {_ts(1)} AS event_ts, {_ts(2)} AS mention_ts, "
    f"{_t(4)} AS source, {_t(5)} AS doc_url, CAST({_t(11)} AS BIGINT) AS confidence, "
    f"CAST({_t(13)} AS DOUBLE) AS doc_tone FROM judged WHERE kind = 'mentions' AND reason IS NULL")

FEED_QUARANTINE_SUMMARY_SQL = JUDGED_SQL + (
    "SELECT file_name, any_value(kind) AS feed, reason, count(*) AS n, min(line_no) AS first_line "
    "FROM judged WHERE reason IS NOT NULL GROUP BY file_name, reason")

_DAYS = ("days AS (SELECT *, CAST(try_strptime(regexp_extract(file_name, '^[0-9]{14}'), '%Y%m%d%H%M%S') AS DATE) AS day "
         "FROM judged WHERE reason IS NULL)")

DAILY_FEED_UPDATE_SQL = JUDGED_SQL.rstrip().rstrip(",") + f""", {_DAYS},
keyed AS (SELECT day, kind, CASE WHEN kind <> 'mentions' AND f[1] <> ''
                 THEN CASE WHEN kind = 'gkg' THEN f[1] ELSE CAST(CAST(f[1] AS BIGINT) AS VARCHAR) END
                 ELSE array_to_string(f, chr(9)) END AS key
          FROM days WHERE day IS NOT NULL),
firsts AS (SELECT kind, key, min(day) AS day FROM keyed GROUP BY ALL),
kept AS (SELECT day, kind AS feed, count(*) AS kept FROM keyed GROUP BY ALL)
SELECT day, feed, kept, (SELECT count(*) FROM firsts f WHERE f.kind = feed AND f.day = kept.day) AS added,
       (SELECT count(*) FROM firsts f WHERE f.kind = feed AND f.day <= kept.day) AS stored FROM kept"""
