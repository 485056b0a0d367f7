"""Country crosswalk, development indicators and country-level coverage summaries.

Lookups here are fixed-size dimensions (a few hundred countries), broadcast
behind a row-count check; the country-day coverage they enrich is already an
aggregate (countries x days), so per-country medians hold one group's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presswatch.functions import share

CROSSWALK_COLUMNS = ("fips", "iso2", "iso3", "country", "region")
ENRICHED_COLUMNS = ("fips", "iso2", "country", "region", "day", "total_mentions", "topic_mentions", "share")


def country_crosswalk(country_list: DataFrame, fips_codes: DataFrame) -> DataFrame:
    """One row per FIPS code with its ISO2, ISO3, country name and region.

    ISO2 codes are upper-cased and trimmed ('NA' is a code, not a gap), '-' in the
    code map means no ISO2, and a FIPS code claimed by several ISO2 codes keeps
    the smallest, so the result is unique on fips.
    """
    countries = country_list.select(
        F.upper(F.trim("iso2")).alias("iso2"), "iso3", F.trim("country").alias("country"), "region")
    codes = (
        fips_codes.select("fips", "iso2", "name").distinct()
        .select("fips", F.nullif(F.col("iso2"), F.lit("-")).alias("iso2"))
        .where(F.col("iso2").isNotNull())
        .distinct()
    )
    pairs = codes.join(countries, "iso2", "inner")
    best = pairs.groupBy("fips").agg(F.min(F.struct("iso2", "iso3", "country", "region")).alias("c"))
    return best.select("fips", "c.iso2", "c.iso3", "c.country", "c.region")


def country_indicators(crosswalk: DataFrame, hdi: DataFrame, epi: DataFrame) -> DataFrame:
    """Per ISO2: 2017 HDI, EPI score and GDP per capita, matched on upper-cased trimmed ISO3."""
    per_iso2 = crosswalk.groupBy("iso2").agg(F.min(F.struct("iso3", "region")).alias("c")).select(
        "iso2", "c.iso3", "c.region")
    hdi_k = (hdi.where(F.col("iso3").isNotNull())
             .select(F.upper(F.trim("iso3")).alias("k"), F.col("hdi_2017").alias("hdi"))
             .groupBy("k").agg(F.max("hdi").alias("hdi")))
    epi_k = (epi.select(F.upper(F.trim("iso3")).alias("k"), F.col("epi_score").alias("epi"), "gdp_per_capita")
             .groupBy("k").agg(F.max("epi").alias("epi"), F.max("gdp_per_capita").alias("gdp_per_capita")))
    keyed = per_iso2.withColumn("k", F.upper(F.trim("iso3")))
    out = keyed.join(hdi_k, "k", "left").join(epi_k, "k", "left")
    return out.select("iso2", "iso3", "region", "hdi", "epi", "gdp_per_capita")


def publisher_country_days(publisher_coverage: DataFrame) -> DataFrame:
    """Publisher coverage summed over domain country names per (fips, day), share recomputed."""
    summed = publisher_coverage.groupBy("fips", "day").agg(
        F.sum("total_mentions").cast("bigint").alias("total_mentions"),
        F.sum("topic_mentions").cast("bigint").alias("topic_mentions"),
    )
    return summed.withColumn("share", share("topic_mentions", "total_mentions"))


def enrich_country_days(coverage: DataFrame, crosswalk: DataFrame, iso2: list[str] | None = None,
                        region: str | None = None, exclude_region: str | None = None) -> DataFrame:
    """Attach ISO2, name and region by FIPS; rows of unknown country or day are dropped.

    Excluding a region keeps the rows whose region is unknown.
    """
    cw = crosswalk.select("fips", "iso2", "country", "region")
    rows = coverage.where(F.col("fips").isNotNull() & F.col("day").isNotNull()).select(
        "fips", "day", "total_mentions", "topic_mentions", "share")
    out = rows.join(cw, "fips", "inner")
    if iso2:
        out = out.where(F.col("iso2").isin(list(iso2)))
    if region is not None:
        out = out.where(F.col("region") == F.lit(region))
    if exclude_region is not None:
        out = out.where(~F.col("region").eqNullSafe(F.lit(exclude_region)))
    return out.select(*ENRICHED_COLUMNS)


def interpolated_quantile(df: DataFrame, column: str, q: float):
    """The exact linearly interpolated q-quantile of a column, as a driver-side scalar."""
    return df.agg(F.percentile(F.col(column).cast("double"), F.lit(q)).alias("t")).first()["t"]


def trim_low_volume(enriched: DataFrame, q: float = 0.05) -> DataFrame:
    """Keep rows whose total is strictly above the global interpolated q-quantile of totals.

    The input is checkpointed first so the quantile and the filter read the same
    materialised rows instead of recomputing the coverage pipeline twice.
    """
    stored = enriched.checkpoint(eager=True)
    t = interpolated_quantile(stored, "total_mentions", q)
    if t is None:
        return stored.limit(0)
    return stored.where(F.col("total_mentions") > F.lit(float(t)))


def country_median_share(rows: DataFrame) -> DataFrame:
    """Per ISO2: exact medians of daily share (nulls skipped), total and topic counts."""
    return rows.groupBy("iso2").agg(
        F.median("share").alias("median_share"),
        F.median(F.col("total_mentions").cast("double")).alias("median_total"),
        F.median(F.col("topic_mentions").cast("double")).alias("median_topic"),
        F.count("*").alias("days"),
    )


def country_pooled_share(rows: DataFrame) -> DataFrame:
    """Per ISO2: summed topic mentions over summed total mentions."""
    return rows.groupBy("iso2").agg(
        F.sum("total_mentions").cast("bigint").alias("total_mentions"),
        F.sum("topic_mentions").cast("bigint").alias("topic_mentions"),
    ).withColumn("pooled_share", share("topic_mentions", "total_mentions"))


def top_countries(pooled: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most mentions (ties broken by ISO2), ranked 1..k.

    The limit runs first (a top-k, no global sort); the rank window then sees k rows.
    """
    order = [F.desc("total_mentions"), F.asc("iso2")]
    top = pooled.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "iso2", "total_mentions", "topic_mentions", "pooled_share")


def compare_viewpoints(about: DataFrame, published: DataFrame) -> DataFrame:
    """Each country's share as talked about beside its share as publisher, and the difference."""
    a = about.select("iso2", F.col("median_share").alias("about_share"))
    p = published.select("iso2", F.col("median_share").alias("published_share"))
    return a.join(p, "iso2", "full").withColumn(
        "difference", F.col("published_share") - F.col("about_share")).select(
        "iso2", "about_share", "published_share", "difference")
