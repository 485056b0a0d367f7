"""Coverage: how many mentions, and how many topic mentions, per country and day.

Plan shape for the actor viewpoint (the largest job):

1. ``distinct()`` over the full mention rows.  Partial aggregation runs before the
   shuffle, so a group of repeated rows collapses map-side however large it is.
2. A left join to the distinct topic URLs flags each mention (one shuffle on the
   URL).  Adaptive execution splits a hot URL partition.
3. Counts are pre-aggregated per (event_id, day) *before* the join to the event
   countries, so a heavily mentioned event becomes one row per day and the event
   join runs on aggregated data, not on mentions.
4. A final small aggregate per (fips, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions import feed_time, share
from presswatch.operators.joins import distinct_domains


def distinct_mentions(mentions: DataFrame) -> DataFrame:
    """Identical mention rows count once (the table has no key)."""
    return mentions.distinct()


def mention_day(col: str = "mention_time"):
    return F.to_date(feed_time(col))


def event_countries(events: DataFrame) -> DataFrame:
    """(event_id, fips) for the distinct actor geo countries of each event; null is a value."""
    return events.select(
        "event_id",
        F.explode(F.array_distinct(F.array("actor1_geo_country", "actor2_geo_country"))).alias("fips"),
    ).distinct()


def flag_topic(mentions: DataFrame, topic_urls: DataFrame) -> DataFrame:
    """Add ``is_topic``: the mention's URL is one of the (distinct) topic URLs."""
    return mentions.join(topic_urls, "doc_url", "left").withColumn(
        "is_topic", F.coalesce(F.col("is_topic"), F.lit(False)))


def flag_topic_mentions(mentions: DataFrame, topic_urls: DataFrame) -> DataFrame:
    m = distinct_mentions(mentions)
    return flag_topic(m, topic_urls).select("event_id", "doc_url", "mention_time", "source", "is_topic")


def attributed_mentions(mentions: DataFrame, events: DataFrame) -> DataFrame:
    """Each distinct mention once per actor country of its event; unknown events vanish."""
    m = distinct_mentions(mentions).select("event_id", "doc_url", mention_day().alias("day"))
    return m.join(event_countries(events), "event_id", "inner").select("event_id", "doc_url", "day", "fips")


def topic_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("doc_url").alias("total_mentions"),
        F.count_if(F.col("is_topic") & F.col("doc_url").isNotNull()).alias("topic_mentions"),
    )


def with_share(df: DataFrame) -> DataFrame:
    return df.withColumn("share", share("topic_mentions", "total_mentions"))


def coverage_of(counts: DataFrame, place: list[str]) -> DataFrame:
    """Coverage per place and day from counts of smaller groups, with the share."""
    summed = counts.groupBy(*place, "day").agg(
        F.sum("total_mentions").cast("bigint").alias("total_mentions"),
        F.sum("topic_mentions").cast("bigint").alias("topic_mentions"),
    )
    return with_share(summed).select(*place, "day", "total_mentions", "topic_mentions", "share")


def coverage_by_actor_country(mentions: DataFrame, events: DataFrame, topic_urls: DataFrame,
                              day_col: str = "mention_time") -> DataFrame:
    """Total and topic mentions per actor country and mention day, with the share."""
    m = distinct_mentions(mentions).select("event_id", "doc_url", mention_day(day_col).alias("day"))
    per_event_day = topic_counts(flag_topic(m, topic_urls), ["event_id", "day"])
    return coverage_of(per_event_day.join(event_countries(events), "event_id", "inner"), ["fips"])


def coverage_by_publisher_country(mentions: DataFrame, domains: DataFrame,
                                  topic_urls: DataFrame) -> DataFrame:
    """Total and topic mentions per publisher (fips, country) of the mention's source and day.

    Counts are pre-aggregated per (source, day) before the domain join, so the
    single hot publisher collapses map-side whichever join strategy is chosen.
    """
    m = distinct_mentions(mentions).select("source", "doc_url", mention_day().alias("day"))
    return coverage_of_publishers(flag_topic(m, topic_urls), domains)


def coverage_of_publishers(flagged: DataFrame, domains: DataFrame) -> DataFrame:
    """Coverage per publisher country from mentions with ``source``, ``day`` and ``is_topic``."""
    per_source_day = topic_counts(flagged, ["source", "day"])
    lookup = distinct_domains(domains)
    located = per_source_day.join(lookup, per_source_day["source"] == lookup["domain"], "left")
    return coverage_of(located, ["fips", "country"])


def locate_mentions(mentions: DataFrame, domains: DataFrame) -> DataFrame:
    m = distinct_mentions(mentions).select("event_id", "doc_url", "source", "mention_time")
    lookup = distinct_domains(domains)
    return m.join(lookup, m["source"] == lookup["domain"], "left").select(
        "event_id", "doc_url", "source", "mention_time", "fips", "country")


def overall_topic_share(mentions: DataFrame, topic_urls: DataFrame) -> DataFrame:
    return share_of_all(flag_topic(distinct_mentions(mentions).select("doc_url"), topic_urls))


def share_of_all(flagged: DataFrame) -> DataFrame:
    """One row: all mentions with a URL, those on the topic, and the share."""
    return with_share(flagged.agg(
        F.count("doc_url").alias("total_mentions"),
        F.count_if(F.col("is_topic")).alias("topic_mentions"),
    ))


def world_share(country_days: DataFrame) -> DataFrame:
    """Sum country-day rows into a world daily series; a two-country mention counts twice."""
    return country_days.groupBy("day").agg(
        F.sum("total_mentions").cast("bigint").alias("total_mentions"),
        F.sum("topic_mentions").cast("bigint").alias("topic_mentions"),
        F.sum("share").alias("share_sum"),
    ).select("day", "total_mentions", "topic_mentions",
             share("topic_mentions", "total_mentions").alias("share"), "share_sum")


def share_peaks(world: DataFrame, threshold: float) -> DataFrame:
    """Days whose world share is strictly above ``threshold``, ranked highest first.

    The ranking window has no partition key, but it runs only over the peak days
    of a daily series (at most one row per calendar day).
    """
    from pyspark.sql.window import Window

    peaks = world.where(F.col("share") > F.lit(threshold))
    w = Window.orderBy(F.desc("share"))
    return peaks.select("day", "share", "total_mentions", "topic_mentions",
                        F.rank().over(w).cast("int").alias("rank"))
