"""Statistics jobs: coverage profiles, histograms, samples, country metrics and fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.operators import actors as actor_ops
from presswatch.operators import approx as approx_ops
from presswatch.operators import geo as geo_ops
from presswatch.operators import stats as ops
from presswatch.operators import tone as tone_ops
from presswatch.plans.geo import crosswalk, viewpoint_country_days, viewpoint_rows
from presswatch.plans.inputs import strict_corpus
from presswatch.plans.sql_parts import actor_ctes, with_ctes
from presswatch.plans.tone import country_tone_rows
from presswatch.operators.corpus import ACTOR_COLUMNS, TONE_COLUMNS
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, AnyCorpus


def _enriched(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    return viewpoint_country_days(Tables(spark, tables_dir), "actor", topic)


def coverage_profile(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Summary statistics of country-day counts and shares."""
    return ops.coverage_profile(_enriched(spark, tables_dir, topic))


def volume_histogram(spark: SparkSession, tables_dir: str, bins: int = 50, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Equal-width histogram of country-day mention volumes."""
    return ops.volume_histogram(_enriched(spark, tables_dir, topic), "total_mentions", bins)


def sample_country_days(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42,
                        topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """A reproducible random sample of n country-day coverage rows."""
    rows = _enriched(spark, tables_dir, topic).select("fips", "day", "total_mentions", "topic_mentions", "share")
    return ops.sample_rows(rows, n, seed)


def metrics_table(t: Tables, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Per viewpoint and ISO2: share, median tone and indicators (materialised once)."""
    about = geo_ops.country_median_share(viewpoint_rows(t, "actor", topic=topic)).select(
        "iso2", F.col("median_share").alias("share"))
    tone = tone_ops.country_median_tone(country_tone_rows(t, topic)).select("iso2", "median_tone")
    actor = about.join(tone, "iso2", "left").select(F.lit("actor").alias("viewpoint"), "iso2", "share",
                                                    "median_tone")
    pooled = geo_ops.country_pooled_share(viewpoint_rows(t, "publisher", trimmed=True, topic=topic))
    publisher = pooled.select(F.lit("publisher").alias("viewpoint"), "iso2", F.col("pooled_share").alias("share"),
                              F.lit(None).cast("double").alias("median_tone"))
    ind = geo_ops.country_indicators(crosswalk(t), t.hdi, t.epi)
    out = actor.unionByName(publisher).join(ind.drop("iso3"), "iso2", "left")
    return out.select("viewpoint", "iso2", "region", "share", "median_tone", "hdi", "epi", "gdp_per_capita")


def country_metrics(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Share and tone metrics per viewpoint and country, joined to development indicators."""
    return metrics_table(Tables(spark, tables_dir), topic)


def _fit_rows(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    return ops.long_fit_rows(metrics_table(Tables(spark, tables_dir), topic).checkpoint())


def indicator_regression(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Huber line of each country metric on each indicator, per scope."""
    return ops.robust_fits(_fit_rows(spark, tables_dir, topic))


def regression_band(spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 7,
                    topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """95% bootstrap band around each robust line."""
    return ops.regression_band(_fit_rows(spark, tables_dir, topic), resamples, 100, seed)


def indicator_correlation(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Pearson correlation of each country metric with each indicator, per scope."""
    return ops.indicator_correlation(_fit_rows(spark, tables_dir, topic))


def approx_daily_median_tone(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Approximate median tone per mention day (a value of the day within 1% of rank)."""
    t = Tables(spark, tables_dir)
    rows = tone_ops.mention_tone(t.mentions, strict_corpus(t, topic, TONE_COLUMNS)).where(
        F.col("day").isNotNull())
    return rows.where(F.col("tone").isNotNull()).groupBy("day").agg(
        approx_ops.approx_median_of("tone").alias("approx_median_tone"))


def approx_top_actors(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Heavy-hitter actors per kind with bounded count error."""
    corpus = strict_corpus(Tables(spark, tables_dir), topic, ACTOR_COLUMNS)
    return approx_ops.heavy_hitters(actor_ops.actor_mentions(corpus))


def approx_country_median_share(spark: SparkSession, tables_dir: str, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Approximate median daily topic share per ISO2, with the exact number of days."""
    rows = viewpoint_rows(Tables(spark, tables_dir), "actor", topic=topic)
    return rows.groupBy("iso2").agg(approx_ops.approx_median_of("share").alias("approx_median_share"),
                                    F.count("*").alias("days"))


_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q2, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM enr"
    for c in ops.PROFILE_COLUMNS)

COVERAGE_PROFILE_SQL = with_ctes(*actor_ctes()) + _PROFILE

VOLUME_HISTOGRAM_SQL = with_ctes(*actor_ctes()) + """,
r AS (SELECT CAST(min(total_mentions) AS DOUBLE) AS lo, CAST(max(total_mentions) AS DOUBLE) AS hi FROM enr),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1
                  ELSE least(CAST(floor((total_mentions - r.lo) / ((r.hi - r.lo) / 50.0)) AS INTEGER) + 1, 50) END AS bin,
             r.lo, r.hi FROM enr, r)
SELECT CAST(bin AS INTEGER) AS bin,
       lo + (bin - 1) * CASE WHEN hi = lo THEN 0 ELSE (hi - lo) / 50.0 END AS low,
       lo + bin * CASE WHEN hi = lo THEN 0 ELSE (hi - lo) / 50.0 END AS high, count(*) AS n
FROM b GROUP BY bin, lo, hi"""
