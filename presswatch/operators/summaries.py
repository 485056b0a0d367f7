"""Monthly summaries per country that can be put together for any period.

A summary has a fixed largest size however many mentions it stands for, so a period is answered
from a few rows per country, and a new month is added without reading earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.operators.coverage import event_countries

TONE_SCHEMA = "iso2 string, n bigint, tones binary, month date"
ARTICLE_SCHEMA = "iso2 string, articles binary, month date"

# Quantile sketches of this size err by about 0.25 percent of the rank.
TONE_SIZE = 2000
# Sketches of up to 2^15 articles are exact; larger ones err by about 0.6 percent.
ARTICLE_BITS = 15


def event_isos(events: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(event_id, iso2) of the known actor countries of each event."""
    return event_countries(events).join(crosswalk.select("fips", "iso2"), "fips").select("event_id", "iso2").distinct()


def tone_summaries(tone_rows: DataFrame, isos: DataFrame) -> DataFrame:
    """Per country and month: the number of tones about it and a sketch of them; rows without a day are left out."""
    about = tone_rows.where("day is not null").join(isos, "event_id")
    return about.groupBy("iso2", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("tone", F.lit(TONE_SIZE)).alias("tones"))


def tone_spread(summaries: DataFrame, *period: Column) -> DataFrame:
    """Per country, and per ``period`` if given: the number of tones, and about their 10th, 50th and 90th percentiles."""
    merged = summaries.groupBy("iso2", *period).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("tones", F.lit(TONE_SIZE)).alias("tones"))
    return merged.select(*[name for name in merged.columns if name != "tones"], *[
        F.kll_sketch_get_quantile_double("tones", F.lit(percent / 100)).alias(f"tone_p{percent}") for percent in (10, 50, 90)])


def article_summaries(topic_mentions: DataFrame, isos: DataFrame) -> DataFrame:
    """Per country and month: a sketch of the distinct articles about it, from mentions (event_id, doc_url, day)."""
    told = topic_mentions.select("event_id", "doc_url", F.trunc("day", "month").alias("month")).distinct()
    # Sketches pass over empty texts, but an empty URL is a URL.
    return told.join(isos, "event_id").groupBy("iso2", "month").agg(
        F.theta_sketch_agg(F.concat(F.lit("u"), "doc_url"), F.lit(ARTICLE_BITS)).alias("articles"))


def covered_together(summaries: DataFrame) -> DataFrame:
    """For each pair of countries, about how many articles are about either and about both.

    There is one sketch of at most 256 KB per country, so all of them fit every executor.
    """
    whole = summaries.groupBy("iso2").agg(F.theta_union_agg("articles", F.lit(ARTICLE_BITS)).alias("articles"))
    codes = whole.agg(F.collect_list("iso2").alias("codes")).select("codes", F.explode("codes").alias("iso2_a"))
    tasks = int(summaries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = codes.select("iso2_a", F.explode(F.filter("codes", lambda code: code > F.col("iso2_a"))).alias("iso2_b"))
    sketches = (pairs.repartition(tasks, "iso2_a", "iso2_b")
                .join(F.broadcast(whole.select(F.col("iso2").alias("iso2_a"), F.col("articles").alias("a"))), "iso2_a")
                .join(F.broadcast(whole.select(F.col("iso2").alias("iso2_b"), F.col("articles").alias("b"))), "iso2_b"))
    counted = sketches.select(
        "iso2_a", "iso2_b", F.theta_sketch_estimate(F.theta_union("a", "b", F.lit(ARTICLE_BITS))).alias("either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("both"))
    return (counted.withColumn("both", F.least("both", "either"))
            .withColumn("overlap", F.col("both") / F.col("either")))
