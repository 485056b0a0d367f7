"""Comparisons of coverage: topics with each other, regions' media, peak days and a country with its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswatch.functions import doc_tone, feed_day, lead_themes, share
from presswatch.operators.actors import top_per_group
from presswatch.operators.coverage import distinct_mentions, event_countries, flag_topic, mention_day, topic_counts


def compare_topics(mentions: DataFrame, gkg: DataFrame, topics: dict[str, tuple[str, ...]], lead: int = 5) -> DataFrame:
    """Monthly share of all mentions and mean tone of several topics, each a named set of theme keys.

    Every topic has a row for every month with mentions.  Mentions are counted per
    article and month before they meet the topics, so a topic more costs little.
    """
    themes = lead_themes("themes", lead)
    on_topics = F.array_compact(F.array(*[
        F.when(F.arrays_overlap(themes, F.array(*map(F.lit, keys))), F.lit(name)) for name, keys in topics.items()]))
    records = gkg.where(F.col("doc_url").isNotNull()).select("record_id", "doc_url", "tone_raw", on_topics.alias("topics"))
    articles = (records.where(F.size("topics") > 0).distinct()
                .select("doc_url", doc_tone("tone_raw").alias("tone"), F.explode("topics").alias("topic"))
                .groupBy("doc_url", "topic").agg(F.sum("tone").alias("tone"), F.count("tone").alias("toned")))
    month = F.trunc(mention_day(), "month")
    per_url = (distinct_mentions(mentions).select("doc_url", month.alias("month")).where(F.col("month").isNotNull())
               .groupBy("doc_url", "month").agg(F.count("*").alias("n")))
    totals = per_url.groupBy("month").agg(
        F.sum(F.when(F.col("doc_url").isNotNull(), F.col("n")).otherwise(0)).alias("total_mentions"))
    found = per_url.join(articles, "doc_url").groupBy("topic", "month").agg(
        F.sum("n").alias("topic_mentions"),
        F.try_divide(F.sum(F.col("n") * F.col("tone")), F.sum(F.col("n") * F.col("toned"))).alias("mean_tone"))
    every = totals.withColumn("topic", F.explode(F.array(*map(F.lit, topics))))
    return (every.join(found, ["topic", "month"], "left")
            .withColumn("topic_mentions", F.coalesce("topic_mentions", F.lit(0)).cast("long"))
            .select("topic", "month", "total_mentions", "topic_mentions",
                    share("topic_mentions", "total_mentions").alias("share"), "mean_tone"))


def region_attention(mentions: DataFrame, events: DataFrame, topic_urls: DataFrame, domains: DataFrame,
                     crosswalk: DataFrame) -> DataFrame:
    """How the media of each region divide their topic mentions among the countries talked about.

    A mention counts once for each pair of a publisher's region and an event's country that it
    reaches.  Mentions are counted per event and source before they are spread.
    """
    regions = (domains.join(crosswalk, "fips").select(F.col("domain").alias("source"), F.col("region").alias("publisher_region"))
               .distinct())
    countries = event_countries(events).join(crosswalk, "fips").select("event_id", "iso2").distinct()
    counts = topic_counts(flag_topic(distinct_mentions(mentions).select("event_id", "source", "doc_url"), topic_urls),
                          ["event_id", "source"])
    pairs = (counts.join(countries, "event_id").join(regions, "source").groupBy("publisher_region", "iso2")
             .agg(F.sum("total_mentions").alias("total_mentions"), F.sum("topic_mentions").alias("topic_mentions")))
    of_region = F.sum("topic_mentions").over(Window.partitionBy("publisher_region"))
    return pairs.select("publisher_region", "iso2", "total_mentions", "topic_mentions",
                        share("topic_mentions", "total_mentions").alias("share"),
                        share("topic_mentions", of_region).alias("attention"))


def peak_day_events(mentions: DataFrame, events: DataFrame, topic_urls: DataFrame, peak_days: DataFrame,
                    k: int = 20) -> DataFrame:
    """The k events that topic mentions of each peak day (day, label) name most."""
    days = F.broadcast(peak_days)  # at most one row per calendar day
    on_peaks = distinct_mentions(mentions).select("event_id", "source", "doc_url", mention_day().alias("day")).join(
        days, "day")
    per_source = (flag_topic(on_peaks, topic_urls).where("is_topic").groupBy("day", "label", "event_id", "source")
                  .agg(F.count("*").alias("n")))
    counted = (per_source.groupBy("day", "label", "event_id").agg(F.sum("n").alias("n"), F.count("source").alias("sources"))
               .join(events.select("event_id"), "event_id", "left_semi"))
    told = events.select("event_id", feed_day("event_day").alias("event_day"), "actor1_name", "actor2_name",
                         "action_geo_fullname", "source_url").dropDuplicates(["event_id"])
    return (top_per_group(counted, ["day", "label"], k, "event_id").join(told, "event_id")
            .select("day", "label", "rank", "event_id", F.col("n").alias("topic_mentions"), "sources", "event_day",
                    "actor1_name", "actor2_name", "action_geo_fullname", "source_url"))


def middle(values):
    """The median of a sorted array."""
    size = F.size(values)
    return (F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))) / 2


def share_anomalies(country_days: DataFrame, k: float = 3, window: int = 30) -> DataFrame:
    """Days on which a country's share departs from its rolling median by more than k median deviations.

    The window holds the country's shares on the last ``window`` calendar days, this one included.
    """
    days = (country_days.groupBy("iso2", "day").agg(F.sum("total_mentions").alias("total_mentions"),
                                                    F.sum("topic_mentions").alias("topic_mentions"))
            .withColumn("share", share("topic_mentions", "total_mentions")).where("share is not null"))
    recent = Window.partitionBy("iso2").orderBy(F.unix_date("day")).rangeBetween(1 - window, 0)
    judged = (days.withColumn("shares", F.sort_array(F.collect_list("share").over(recent)))
              .withColumn("median_share", middle(F.col("shares")))
              .withColumn("apart", F.sort_array(F.transform("shares", lambda s: F.abs(s - F.col("median_share")))))
              .withColumn("deviation", middle(F.col("apart"))))
    return (judged.where(F.abs(F.col("share") - F.col("median_share")) - k * F.col("deviation") > 1e-9)
            .select("iso2", "day", "total_mentions", "share", "median_share", "deviation"))
