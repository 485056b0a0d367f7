"""The whole study of one topic: every result table from a corpus that is cut once and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswatch.plans import actors, corpus, coverage, geo, graph, stats, tone
from presswatch.session import scratch_path
from presswatch.sources import sinks
from presswatch.topic import ENVIRONMENT, AnyCorpus, StoredCorpus, StoredMentions, Topic

RESULTS = (coverage.coverage_by_actor_country, coverage.coverage_by_publisher_country, tone.tone_by_actor_country,
           tone.tone_by_publisher_country, graph.cooccurrence_edges, graph.actor_communities, stats.country_metrics)


def topic_study(spark: SparkSession, tables_dir: str, target: str | None = None,
                topic: AnyCorpus = ENVIRONMENT) -> DataFrame:
    """Write the study's tables into folder ``target`` (new if not given) and return the world series of share and tone.

    The strict corpus and the mentions with what it says of them are written first, unless stored
    ones are given; all results start from them.
    """
    target = target or scratch_path(spark, "topic_study")
    if isinstance(topic, Topic):
        sinks.write_stage(corpus.strict_topic_corpus(spark, tables_dir, topic), f"{target}/corpus")
        topic = StoredCorpus(f"{target}/corpus")
    if isinstance(topic, StoredCorpus):
        coverage.mention_store(spark, tables_dir, topic, f"{target}/mentions")
        topic = StoredMentions(f"{target}/mentions", topic)
    sinks.write_stage(actors.top_actors(spark, tables_dir, topic=topic), f"{target}/top_actors", ["kind"])
    for job in RESULTS:
        sinks.write_stage(job(spark, tables_dir, topic=topic), f"{target}/{job.__name__}")
    share = geo.world_topic_share(spark, tables_dir, topic).drop("share_sum")
    world = share.join(tone.daily_median_tone(spark, tables_dir, topic), "day", "full")
    sinks.write_stage(world, f"{target}/world")
    return spark.read.parquet(f"{target}/world")


TOPIC_STUDY_SQL = f"""
SELECT coalesce(w.day, t.day) AS day, w.total_mentions, w.topic_mentions, w.share, t.median_tone
FROM ({geo.WORLD_TOPIC_SHARE_SQL}) w FULL JOIN ({tone.DAILY_MEDIAN_TONE_SQL}) t ON w.day = t.day"""
