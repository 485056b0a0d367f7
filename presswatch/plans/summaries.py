"""Jobs that keep monthly summaries per country and answer from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.operators import coverage, tone
from presswatch.operators import summaries as ops
from presswatch.operators.corpus import TONE_COLUMNS
from presswatch.plans.geo import crosswalk
from presswatch.plans.inputs import strict_corpus, topic_urls
from presswatch.plans.sql_parts import (
    CROSSWALK_CTE, EVENT_COUNTRIES_CTE, FLAGGED_CTE, MENTIONS_CTE, TOPIC_URLS_CTE, strict_cte, with_ctes,
)
from presswatch.session import scratch_path
from presswatch.sources.sinks import replace_months
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, AnyCorpus


def _mentions_of(t: Tables, month: str | None) -> DataFrame:
    """The mentions of one month, say 201606, or all."""
    return t.mentions if month is None else t.mentions.where(F.col("mention_time").startswith(str(month)))


def country_tone_spread(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT, month: str | None = None,
                        target: str | None = None) -> DataFrame:
    """How widely the tone about each country ranges in a year.

    Summaries per country and month are stored in ``target`` first: those of one ``month`` (say 201606), which are added to
    what is there, or of all.  ``operators.summaries.tone_spread`` answers for any other run of months.
    """
    t, target = Tables(spark, tables_dir), target or scratch_path(spark, "tones")
    rows = tone.mention_tone(_mentions_of(t, month), strict_corpus(t, topic, TONE_COLUMNS))
    replace_months(ops.tone_summaries(rows, ops.event_isos(t.events, crosswalk(t))), target)
    return ops.tone_spread(spark.read.schema(ops.TONE_SCHEMA).parquet(target), F.year("month").alias("year")).select(
        "iso2", "year", "n", "tone_p10", "tone_p50", "tone_p90")


def countries_covered_together(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT,
                               month: str | None = None, target: str | None = None) -> DataFrame:
    """For each pair of countries, about how many topic articles are about either and about both.

    Summaries per country and month are stored in ``target`` first, as for the spread of tone.
    """
    t, target = Tables(spark, tables_dir), target or scratch_path(spark, "articles")
    told = _mentions_of(t, month).select("event_id", "doc_url", coverage.mention_day().alias("day")).distinct()
    on_topic = coverage.flag_topic(told, topic_urls(t, topic)).where("is_topic")
    replace_months(ops.article_summaries(on_topic, ops.event_isos(t.events, crosswalk(t))), target)
    return ops.covered_together(spark.read.schema(ops.ARTICLE_SCHEMA).parquet(target))


# Exact counts, which the estimates equal as long as no country has more than 32,768 articles.
COUNTRIES_COVERED_TOGETHER_SQL = with_ctes(strict_cte(), MENTIONS_CTE, TOPIC_URLS_CTE, FLAGGED_CTE, EVENT_COUNTRIES_CTE,
                                           CROSSWALK_CTE) + """,
about AS (SELECT DISTINCT cw.iso2, f.doc_url FROM flagged f JOIN ec USING (event_id) JOIN cw USING (fips) WHERE f.is_topic),
sizes AS (SELECT iso2, count(*) AS n FROM about GROUP BY iso2),
shared AS (SELECT a.iso2 AS iso2_a, b.iso2 AS iso2_b, count(*) AS n
           FROM about a JOIN about b ON a.doc_url = b.doc_url AND a.iso2 < b.iso2 GROUP BY ALL)
SELECT a.iso2 AS iso2_a, b.iso2 AS iso2_b, a.n + b.n - coalesce(s.n, 0) AS either, coalesce(s.n, 0) AS both,
       coalesce(s.n, 0) / (a.n + b.n - coalesce(s.n, 0)) AS overlap
FROM sizes a JOIN sizes b ON a.iso2 < b.iso2 LEFT JOIN shared s ON s.iso2_a = a.iso2 AND s.iso2_b = b.iso2"""
