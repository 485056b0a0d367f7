"""Mentions stored once, with all that coverage and tone jobs would otherwise work out on every run.

A stored mention knows whether its article is on the topic, the article's tone and the countries
of its event.  Jobs that start from the store therefore join neither articles nor events;
they count stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions import feed_time
from presswatch.operators.coverage import (
    coverage_of, coverage_of_publishers, distinct_mentions, event_countries, topic_counts,
)
from presswatch.operators.tone import mean_tone_of
from presswatch.sources.sinks import merge_rows

# ``mention`` is the row as the feed delivered it; mentions have no id, so all of it is their key.
SCHEMA = """mention struct<event_id: bigint, event_time: string, mention_time: string, mention_type: bigint, source: string,
    doc_url: string, sentence_id: bigint, confidence: bigint, doc_len: bigint, doc_tone: double>,
    mention_ts timestamp, is_topic boolean, tone_count bigint, tone_sum double, actor_countries array<string>, period string"""


def described_mentions(mentions: DataFrame, events: DataFrame, corpus: DataFrame) -> DataFrame:
    """Every distinct mention with its time, topic flag, article tone and event countries.

    ``corpus`` needs doc_url and tone, a row per record.  A null URL matches no article.  The countries are null where
    ``events`` lacks the event; a null among them stands last and means an actor without a country.
    """
    # Grouped by the length too, the URLs are dealt anew for the join, where Spark can then split a hot URL.
    articles = (corpus.where("doc_url is not null").groupBy("doc_url", F.length("doc_url").alias("length"))
                .agg(F.count("tone").alias("tone_count"), F.sum("tone").alias("tone_sum"))
                .select("doc_url", "tone_count", "tone_sum", F.lit(True).alias("is_topic")))
    countries = (event_countries(events).groupBy("event_id").agg(F.collect_set(F.struct("fips")).alias("found"))
                 .select("event_id", F.array_sort(F.transform("found", lambda c: c["fips"])).alias("actor_countries")))
    rows = distinct_mentions(mentions)
    # The join by URL comes last: where Spark splits a hot URL, the parts are also written apart.
    return (rows.join(countries, "event_id", "left").join(articles, "doc_url", "left")
            .select(F.struct(*rows.columns).alias("mention"), feed_time("mention_time").alias("mention_ts"),
                    F.coalesce("is_topic", F.lit(False)).alias("is_topic"),
                    F.coalesce("tone_count", F.lit(0)).cast("long").alias("tone_count"), "tone_sum", "actor_countries"))


def add_mentions(mentions: DataFrame, events: DataFrame, corpus: DataFrame, path: str) -> None:
    """Add mentions to the store at ``path``, which is made if there is none.

    Only the months of the added mentions are read.  A mention that is stored already
    stays as it is, or is replaced if its article or event is told differently now; so adding a batch again changes nothing.
    """
    merge_rows(described_mentions(mentions, events, corpus), path, "mention", F.date_format("mention_ts", "yyyy-MM"),
               period_of_key=True, one_per_key=True)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored mentions: all columns of the feed's, and those that the store adds."""
    return spark.read.schema(SCHEMA).parquet(path).select(
        "mention.*", "mention_ts", "is_topic", "tone_count", "tone_sum", "actor_countries")


def _with_day(stored: DataFrame) -> DataFrame:
    return stored.withColumn("day", F.to_date("mention_ts"))


def coverage_by_actor_country(stored: DataFrame) -> DataFrame:
    """As the job on the feeds; mentions are counted per set of countries before they are spread."""
    counts = topic_counts(_with_day(stored), ["actor_countries", "day"])
    return coverage_of(counts.withColumn("fips", F.explode("actor_countries")), ["fips"])


def coverage_by_publisher_country(stored: DataFrame, domains: DataFrame) -> DataFrame:
    """As the job on the feeds."""
    return coverage_of_publishers(_with_day(stored), domains)


def summed_tone(stored: DataFrame) -> DataFrame:
    """(event_id, day, tones, records) of every mention whose article has a tone."""
    return _with_day(stored).where("tone_count > 0").select(
        "event_id", "day", F.col("tone_sum").alias("tones"), F.col("tone_count").alias("records"))


def tone_by_actor_country(stored: DataFrame) -> DataFrame:
    """As the job on the feeds, without a join."""
    per_set = (_with_day(stored).where("tone_count > 0").groupBy("actor_countries", "day")
               .agg(F.sum("tone_sum").alias("s"), F.sum("tone_count").alias("c")))
    return mean_tone_of(per_set.withColumn("fips", F.explode("actor_countries")), ["fips"])
