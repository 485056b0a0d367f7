"""Ask the tables and results in SQL.

``register`` names everything for one session; then ``spark.sql`` answers statements such as

    SELECT * FROM coverage_by_actor_country(array('ENV_COAL', 'ENV_OIL')) WHERE day >= '2016-01-01'

Views: every stored table by its name, and

- ``mentions`` (event_id, doc_url, source, day): each distinct mention once;
- ``articles`` (record_id, doc_url, source, tone, themes): each record once, with its leading themes;
- ``event_countries`` (event_id, fips) and ``country_crosswalk`` (fips, iso2, iso3, country, region).

Table functions take a topic as an array of theme keys, given as a constant:

- ``coverage_by_actor_country(topic)`` and ``tone_by_actor_country(topic)`` return the
  rows of the jobs of the same names;
- ``coverage_by_topic(topics)`` takes each key as a topic of its own and reads the mentions once for all.

Spark puts a function's text into the statement before planning, so filters and
column choices reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from presswatch.functions import doc_tone, lead_themes
from presswatch.operators import coverage as ops
from presswatch.operators.corpus import distinct_records
from presswatch.plans.geo import crosswalk
from presswatch.sources.tables import TABLE_NAMES, Tables, read_table
from presswatch.topic import ENVIRONMENT

FUNCTIONS = {
    "coverage_by_actor_country(topic ARRAY<STRING>)": """
        TABLE (fips STRING, day DATE, total_mentions BIGINT, topic_mentions BIGINT, share DOUBLE)
        RETURN WITH urls AS (
          SELECT DISTINCT doc_url, true AS on_topic FROM articles WHERE arrays_overlap(themes, topic)),
        event_days AS (
          SELECT event_id, day, count(doc_url) AS total, count(on_topic) AS hits
          FROM mentions LEFT JOIN urls USING (doc_url) GROUP BY event_id, day)
        SELECT fips, day, sum(total), sum(hits), try_divide(CAST(sum(hits) AS DOUBLE), CAST(sum(total) AS DOUBLE))
        FROM event_days JOIN event_countries USING (event_id) GROUP BY fips, day""",
    "tone_by_actor_country(topic ARRAY<STRING>)": """
        TABLE (fips STRING, day DATE, mean_tone DOUBLE, n BIGINT)
        RETURN WITH urls AS (
          SELECT doc_url, sum(tone) AS tones, count(*) AS records FROM articles
          WHERE tone IS NOT NULL AND arrays_overlap(themes, topic) GROUP BY doc_url),
        event_days AS (
          SELECT event_id, day, sum(tones) AS tones, sum(records) AS records
          FROM mentions JOIN urls USING (doc_url) GROUP BY event_id, day)
        SELECT fips, day, sum(tones) / sum(records), sum(records)
        FROM event_days JOIN event_countries USING (event_id) GROUP BY fips, day""",
    "coverage_by_topic(topics ARRAY<STRING>)": """
        TABLE (topic STRING, fips STRING, day DATE, total_mentions BIGINT, topic_mentions BIGINT)
        RETURN WITH urls AS (
          SELECT doc_url, explode(array_distinct(array_intersect(themes, topics))) AS topic FROM articles),
        hits AS (
          SELECT topic, event_id, day, count(*) AS n
          FROM mentions JOIN (SELECT DISTINCT doc_url, topic FROM urls) USING (doc_url) GROUP BY topic, event_id, day),
        topic_days AS (
          SELECT topic, fips, day, sum(n) AS n FROM hits JOIN event_countries USING (event_id) GROUP BY topic, fips, day),
        event_days AS (SELECT event_id, day, count(doc_url) AS total FROM mentions GROUP BY event_id, day),
        country_days AS (
          SELECT fips, day, total, explode(array_distinct(topics)) AS topic
          FROM (SELECT fips, day, sum(total) AS total FROM event_days JOIN event_countries USING (event_id) GROUP BY fips, day))
        SELECT c.topic, c.fips, c.day, c.total, coalesce(t.n, 0)
        FROM country_days c LEFT JOIN topic_days t ON t.topic = c.topic AND t.fips <=> c.fips AND t.day <=> c.day""",
}


def register(spark: SparkSession, tables_dir: str, lead: int = 5) -> None:
    """Name the tables, views and functions in this session; ``lead`` themes of an article decide its topics.

    Tables that the folder lacks are left out, and views built on them fail when asked for.
    """
    t = Tables(spark, tables_dir)
    for name in TABLE_NAMES:
        try:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    articles = t.gkg.select("record_id", "doc_url", "source", doc_tone("tone_raw").alias("tone"),
                            lead_themes("themes", lead).alias("themes"))
    distinct_records(articles).createOrReplaceTempView("articles")
    (ops.distinct_mentions(t.mentions).select("event_id", "doc_url", "source", ops.mention_day().alias("day"))
     .createOrReplaceTempView("mentions"))
    ops.event_countries(t.events).createOrReplaceTempView("event_countries")
    crosswalk(t).createOrReplaceTempView("country_crosswalk")
    for head, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {head} RETURNS {body}")


def country_topics_statement(topics: tuple[str, ...]) -> str:
    """One statement: what each country's coverage is about, next to the world's."""
    keys = ", ".join(f"'{key}'" for key in topics)
    return f"""
        WITH countries AS (
          SELECT iso2, topic, sum(total_mentions) AS total_mentions, sum(topic_mentions) AS topic_mentions
          FROM coverage_by_topic(array({keys})) JOIN country_crosswalk USING (fips)
          WHERE day IS NOT NULL GROUP BY iso2, topic),
        shares AS (
          SELECT *, try_divide(CAST(topic_mentions AS DOUBLE), CAST(total_mentions AS DOUBLE)) AS share,
            try_divide(CAST(sum(topic_mentions) OVER (PARTITION BY topic) AS DOUBLE),
                       CAST(sum(total_mentions) OVER (PARTITION BY topic) AS DOUBLE)) AS world_share
          FROM countries)
        SELECT *, try_divide(share, world_share) AS lift FROM shares"""


def sql_country_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of mentions for every environment key, and how it compares with the world (``lift``)."""
    register(spark, tables_dir)
    return spark.sql(country_topics_statement(ENVIRONMENT.keys))
