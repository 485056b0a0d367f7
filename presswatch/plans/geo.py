"""Country jobs: crosswalk, indicators, enriched country-days and per-country shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswatch.operators import coverage as cov_ops
from presswatch.operators import geo as ops
from presswatch.plans.inputs import actor_coverage, publisher_coverage
from presswatch.plans.sql_parts import (
    CROSSWALK_CTE, actor_ctes, both_ctes, publisher_ctes, trimmed_cte, with_ctes,
)
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, AnyCorpus


def crosswalk(t: Tables) -> DataFrame:
    return ops.country_crosswalk(t.country_list, t.fips_codes)


def viewpoint_country_days(t: Tables, viewpoint: str = "actor", topic: AnyCorpus = ENVIRONMENT,
                           iso2: list[str] | None = None, region: str | None = None,
                           exclude_region: str | None = None) -> DataFrame:
    """Coverage of one viewpoint ('actor': countries talked about; 'publisher': publishing)."""
    if viewpoint == "actor":
        cov = actor_coverage(t, topic)
    elif viewpoint == "publisher":
        cov = ops.publisher_country_days(publisher_coverage(t, topic))
    else:
        raise ValueError(f"viewpoint must be 'actor' or 'publisher', not {viewpoint!r}")
    return ops.enrich_country_days(cov, crosswalk(t), iso2, region, exclude_region)


def viewpoint_rows(t: Tables, viewpoint: str = "actor", trimmed: bool = False, q: float = 0.05,
                   region: str | None = None, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    rows = viewpoint_country_days(t, viewpoint, topic)
    if trimmed:
        rows = ops.trim_low_volume(rows, q)
    if region is not None:
        rows = rows.where(rows["region"] == region)
    return rows


def country_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean FIPS -> ISO2/ISO3/name/region row per FIPS code."""
    return crosswalk(Tables(spark, tables_dir))


def country_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2017 HDI, EPI score and GDP per capita per ISO2 of the crosswalk."""
    t = Tables(spark, tables_dir)
    return ops.country_indicators(crosswalk(t), t.hdi, t.epi)


def enrich_country_days(spark: SparkSession, tables_dir: str, viewpoint: str = "actor",
                        iso2: list[str] | None = None, region: str | None = None,
                        exclude_region: str | None = None,
                        topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Country-day coverage with ISO2, name and region; unknown countries dropped."""
    return viewpoint_country_days(Tables(spark, tables_dir), viewpoint, topic, iso2, region, exclude_region)


def trim_low_volume(spark: SparkSession, tables_dir: str, viewpoint: str = "actor", q: float = 0.05,
                    topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Enriched country-days above the global q-quantile of total mentions."""
    return viewpoint_rows(Tables(spark, tables_dir), viewpoint, trimmed=True, q=q, topic=topic)


def country_median_share(spark: SparkSession, tables_dir: str, viewpoint: str = "actor",
                         trimmed: bool = False, region: str | None = None,
                         topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Per ISO2: median daily share and median daily counts (the coverage map's data)."""
    rows = viewpoint_rows(Tables(spark, tables_dir), viewpoint, trimmed, region=region, topic=topic)
    return ops.country_median_share(rows)


def country_pooled_share(spark: SparkSession, tables_dir: str, viewpoint: str = "actor",
                         trimmed: bool = False, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Per ISO2: summed topic mentions over summed total mentions."""
    return ops.country_pooled_share(viewpoint_rows(Tables(spark, tables_dir), viewpoint, trimmed, topic=topic))


def top_countries(spark: SparkSession, tables_dir: str, k: int = 10, viewpoint: str = "actor",
                  trimmed: bool = False, topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """The k countries with the most mentions and their pooled share."""
    return ops.top_countries(country_pooled_share(spark, tables_dir, viewpoint, trimmed, topic), k)


def compare_viewpoints(spark: SparkSession, tables_dir: str,
                       topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Each country's share as talked about beside its share as publisher."""
    t = Tables(spark, tables_dir)
    about = ops.country_median_share(viewpoint_rows(t, "actor", topic=topic))
    published = ops.country_median_share(viewpoint_rows(t, "publisher", topic=topic))
    return ops.compare_viewpoints(about, published)


def world_topic_share(spark: SparkSession, tables_dir: str,
                      topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """World daily topic share from the trimmed actor-viewpoint country-days."""
    return cov_ops.world_share(viewpoint_rows(Tables(spark, tables_dir), "actor", trimmed=True, topic=topic))


def share_peaks(spark: SparkSession, tables_dir: str, threshold: float = 0.3,
                topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Days whose world topic share exceeds ``threshold``, highest first."""
    return cov_ops.share_peaks(world_topic_share(spark, tables_dir, topic), threshold)


COUNTRY_CROSSWALK_SQL = with_ctes(CROSSWALK_CTE) + "SELECT * FROM cw"

COUNTRY_INDICATORS_SQL = with_ctes(CROSSWALK_CTE) + """,
ci AS (SELECT iso2, iso3, region FROM (SELECT *, row_number() OVER (PARTITION BY iso2 ORDER BY iso3, region NULLS FIRST) rn FROM cw) WHERE rn = 1),
h AS (SELECT upper(trim(iso3)) AS k, max(hdi_2017) AS hdi FROM hdi_scores WHERE iso3 IS NOT NULL GROUP BY 1),
e AS (SELECT upper(trim(iso3)) AS k, max(epi_score) AS epi, max(gdp_per_capita) AS gdp_per_capita FROM epi_scores GROUP BY 1)
SELECT ci.iso2, ci.iso3, ci.region, h.hdi, e.epi, e.gdp_per_capita
FROM ci LEFT JOIN h ON upper(trim(ci.iso3)) = h.k LEFT JOIN e ON upper(trim(ci.iso3)) = e.k"""

ENRICH_COUNTRY_DAYS_SQL = with_ctes(*actor_ctes()) + "SELECT * FROM enr"

TRIM_LOW_VOLUME_SQL = with_ctes(*actor_ctes(), trimmed_cte("tr", "enr")) + "SELECT * FROM tr"

_MEDIANS = ("SELECT iso2, median(share) AS median_share, median(CAST(total_mentions AS DOUBLE)) AS median_total, "
            "median(CAST(topic_mentions AS DOUBLE)) AS median_topic, count(*) AS days FROM {src} GROUP BY iso2")

_POOLED = ("SELECT iso2, CAST(sum(total_mentions) AS BIGINT) AS total_mentions, "
           "CAST(sum(topic_mentions) AS BIGINT) AS topic_mentions, "
           "CAST(sum(topic_mentions) AS DOUBLE) / nullif(sum(total_mentions), 0) AS pooled_share "
           "FROM {src} GROUP BY iso2")

COUNTRY_MEDIAN_SHARE_SQL = with_ctes(*actor_ctes()) + _MEDIANS.format(src="enr")

COUNTRY_POOLED_SHARE_SQL = with_ctes(*actor_ctes()) + _POOLED.format(src="enr")

TOP_COUNTRIES_SQL = with_ctes(*actor_ctes()) + (
    "SELECT CAST(row_number() OVER (ORDER BY total_mentions DESC, iso2) AS INTEGER) AS rank, * "
    f"FROM ({_POOLED.format(src='enr')}) ORDER BY total_mentions DESC, iso2 LIMIT 10"
)

COMPARE_VIEWPOINTS_SQL = with_ctes(*both_ctes()) + (
    f"SELECT coalesce(a.iso2, p.iso2) AS iso2, a.median_share AS about_share, p.median_share AS published_share, "
    f"p.median_share - a.median_share AS difference FROM ({_MEDIANS.format(src='enr')}) a "
    f"FULL JOIN ({_MEDIANS.format(src='enrp')}) p ON a.iso2 = p.iso2"
)

_WORLD = (
    "SELECT day, CAST(sum(total_mentions) AS BIGINT) AS total_mentions, "
    "CAST(sum(topic_mentions) AS BIGINT) AS topic_mentions, "
    "CAST(sum(topic_mentions) AS DOUBLE) / nullif(sum(total_mentions), 0) AS share, "
    "sum(share) AS share_sum FROM tr GROUP BY day"
)

WORLD_TOPIC_SHARE_SQL = with_ctes(*actor_ctes(), trimmed_cte("tr", "enr")) + _WORLD

SHARE_PEAKS_SQL = with_ctes(*actor_ctes(), trimmed_cte("tr", "enr")) + (
    f"SELECT day, share, total_mentions, topic_mentions, CAST(rank() OVER (ORDER BY share DESC) AS INTEGER) AS rank "
    f"FROM ({_WORLD}) WHERE share > 0.3"
)

PUBLISHER_MEDIAN_SHARE_SQL = with_ctes(*publisher_ctes()) + _MEDIANS.format(src="enrp")
