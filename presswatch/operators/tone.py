"""Tone of topic coverage: mention-weighted article tone by day and country.

Each mention takes the tone of every strict-corpus article with its URL, without
de-duplicating repeated URLs, so an article published under two records weighs
twice.  Means are pre-aggregated as (sum, count) before any fan-out join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswatch.operators.coverage import distinct_mentions, event_countries, mention_day
from presswatch.operators.joins import distinct_domains


def mention_tone(mentions: DataFrame, corpus: DataFrame, with_publisher_source: bool = False) -> DataFrame:
    """One row per (distinct mention, strict record with its URL and a tone)."""
    m = distinct_mentions(mentions).select("event_id", "doc_url", "source", mention_day().alias("day"))
    recs = corpus.where(F.col("tone").isNotNull() & F.col("doc_url").isNotNull()).select(
        "doc_url", "record_id", "tone", F.col("source").alias("record_source"))
    out = m.join(recs, "doc_url", "inner")
    cols = ["event_id", "doc_url", "source", "day", "record_id", "tone"]
    if with_publisher_source:
        cols.append("record_source")
    return out.select(*cols)


def summed_tone(mentions: DataFrame, corpus: DataFrame) -> DataFrame:
    """(event_id, day, tones, records) per distinct mention: the summed tone of the strict records with its URL.

    Enough for means; an article with many records and many mentions is never multiplied out.
    """
    m = distinct_mentions(mentions).select("event_id", "doc_url", mention_day().alias("day"))
    per_url = corpus.where(F.col("tone").isNotNull() & F.col("doc_url").isNotNull()).groupBy("doc_url").agg(
        F.sum("tone").alias("tones"), F.count("*").alias("records"))
    return m.join(per_url, "doc_url").select("event_id", "day", "tones", "records")


def daily_median_tone(tone_rows: DataFrame) -> DataFrame:
    """Exact median tone per mention day, rounded to 2 places with ties to even.

    Equal tones are counted before the shuffle; the median is read off the running counts.
    """
    counts = tone_rows.where(F.col("day").isNotNull()).groupBy("day", "tone").agg(F.count("*").alias("n"))
    day = Window.partitionBy("day")
    running = counts.select("day", "tone", F.sum("n").over(day.orderBy("tone")).alias("up_to"),
                            F.sum("n").over(day).alias("total"))
    # The two middle places are the same for an odd total.
    low, high = (F.min(F.when(F.col("up_to") >= place, F.col("tone")))
                 for place in (F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1))
    return running.groupBy("day").agg(F.bround(low * 0.5 + high * 0.5, 2).alias("median_tone"))


def daily_mean_tone(summed: DataFrame) -> DataFrame:
    """Mean tone per mention day, from ``summed_tone`` rows; ``n`` counts pairs of a mention and a record."""
    return summed.where(F.col("day").isNotNull()).groupBy("day").agg(
        (F.sum("tones") / F.sum("records")).alias("mean_tone"), F.sum("records").alias("n"))


def tone_by_actor_country(summed: DataFrame, events: DataFrame) -> DataFrame:
    """Mean tone per actor country and mention day, from ``summed_tone`` rows.

    Tone is summed per (event_id, day) first, so a heavily mentioned event joins
    its countries as one row per day.
    """
    per_event = summed.groupBy("event_id", "day").agg(F.sum("tones").alias("s"), F.sum("records").alias("c"))
    return mean_tone_of(per_event.join(event_countries(events), "event_id", "inner"), ["fips"])


def mean_tone_of(sums: DataFrame, place: list[str]) -> DataFrame:
    """Mean tone per place and day from the sums ``s`` and counts ``c`` of smaller groups."""
    return sums.groupBy(*place, "day").agg(
        (F.sum("s") / F.sum("c")).alias("mean_tone"), F.sum("c").cast("bigint").alias("n"))


def tone_by_publisher_country(tone_rows_with_source: DataFrame, domains: DataFrame) -> DataFrame:
    """Mean tone per day and the article publisher's (fips, country), by the record's source."""
    per_source = tone_rows_with_source.groupBy("record_source", "day").agg(
        F.sum("tone").alias("s"), F.count("*").alias("c"))
    lookup = distinct_domains(domains)
    located = per_source.join(lookup, per_source["record_source"] == lookup["domain"], "left")
    return mean_tone_of(located, ["fips", "country"])


def country_median_tone(country_tone_rows: DataFrame) -> DataFrame:
    """Per ISO2: exact median of its daily mean tones over all its FIPS-day rows."""
    return country_tone_rows.groupBy("iso2").agg(
        F.median("mean_tone").alias("median_tone"), F.count("*").alias("days"))


def tone_peaks(daily: DataFrame, high: float = -1.0, low: float = -3.5) -> DataFrame:
    """Label days above ``high`` (and not exactly 0) positive, below ``low`` negative."""
    label = (F.when((F.col("mean_tone") > F.lit(high)) & (F.col("mean_tone") != F.lit(0.0)), F.lit("positive"))
             .when(F.col("mean_tone") < F.lit(low), F.lit("negative")))
    return daily.select("day", "mean_tone", label.alias("label")).where(F.col("label").isNotNull())


def country_timeline(enriched: DataFrame, country_tone_rows: DataFrame) -> DataFrame:
    """Per ISO2 and calendar month: pooled topic share and median of daily mean tone."""
    cov = enriched.groupBy("iso2", F.trunc("day", "month").alias("month")).agg(
        F.sum("total_mentions").cast("bigint").alias("total_mentions"),
        F.sum("topic_mentions").cast("bigint").alias("topic_mentions"))
    tone = country_tone_rows.groupBy("iso2", F.trunc("day", "month").alias("month")).agg(
        F.median("mean_tone").alias("median_tone"))
    out = cov.join(tone, ["iso2", "month"], "full")
    return out.select(
        "iso2", "month", "total_mentions", "topic_mentions",
        F.try_divide(F.col("topic_mentions").cast("double"), F.col("total_mentions").cast("double")).alias("share"),
        "median_tone")
