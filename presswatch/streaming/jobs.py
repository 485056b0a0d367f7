"""The streaming jobs: feed ingestion, coverage, world share, tone, corpus and actor ranks.

Every job takes the folder of input tables, an output folder for its tables and
a checkpoint folder for its progress.  Static inputs (events, the strict topic
URLs) are materialised once into the output folder so micro-batches read small
stage tables instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions import feed_time
from presswatch.operators import actors as actor_ops
from presswatch.operators import corpus as corpus_ops
from presswatch.operators import coverage as cov_ops
from presswatch.operators import geo as geo_ops
from presswatch.operators import tone as tone_ops
from presswatch.sources import feeds, sinks
from presswatch.sources.tables import Tables
from presswatch.streaming.runner import run_available, table_stream
from presswatch.topic import ENVIRONMENT, Topic


def ingest_feed_batches(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Parse arriving feed files of all kinds into tables plus a quarantine; return per-file counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = feeds.judge_lines(batch).persist()
        for kind, parse in feeds.PARSERS.items():
            parse(judged).write.mode("overwrite").parquet(f"{out_dir}/{kind}/batch={batch_id}")
        feeds.quarantine(judged).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        feeds.file_summary(judged).write.mode("overwrite").parquet(f"{out_dir}/files/batch={batch_id}")
        judged.unpersist()

    run_available(table_stream(spark, tables_dir, "feed_lines", files_per_batch), handle, checkpoint)
    files = spark.read.parquet(f"{out_dir}/files")
    return files.groupBy("file_name").agg(
        F.first("feed", ignorenulls=True).alias("feed"), F.max("lines").alias("lines"),
        F.max("kept").alias("kept"), F.max("rejected").alias("rejected"))


def _static_inputs(spark: SparkSession, t: Tables, out_dir: str, topic: Topic) -> tuple[DataFrame, DataFrame]:
    """Event countries and strict topic URLs, written once and read back as stage tables."""
    return (sinks.stored_once(spark, lambda: cov_ops.event_countries(t.events), f"{out_dir}/_event_countries"),
            sinks.stored_once(spark, lambda: corpus_ops.strict_topic_urls(t.gkg, topic), f"{out_dir}/_topic_urls"))


def coverage_for(mentions: DataFrame, ec: DataFrame, urls: DataFrame, day_col: str) -> DataFrame:
    """Actor-country coverage from stored event countries (one row per event and country)."""
    m = cov_ops.distinct_mentions(mentions).select(
        "event_id", "doc_url", cov_ops.mention_day(day_col).alias("day"))
    per_event_day = cov_ops.topic_counts(cov_ops.flag_topic(m, urls), ["event_id", "day"])
    cov = per_event_day.join(ec, "event_id").groupBy("fips", "day").agg(
        F.sum("total_mentions").cast("bigint").alias("total_mentions"),
        F.sum("topic_mentions").cast("bigint").alias("topic_mentions"))
    return cov_ops.with_share(cov).select("fips", "day", "total_mentions", "topic_mentions", "share")


def stream_coverage_by_actor_country(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str,
                                     lateness_days: int = 3, topic: Topic = ENVIRONMENT,
                                     files_per_batch: int | None = None) -> DataFrame:
    """Actor-country coverage by event day over streamed mentions seen within the lateness.

    Mentions later than ``lateness_days`` after their event go to a late-rows
    table, those with an invalid time nowhere; counted rows are stored by event day, and each batch recomputes the
    event days it touched from everything stored so far.
    """
    t = Tables(spark, tables_dir)
    ec, urls = _static_inputs(spark, t, out_dir, topic)
    store, late, result = f"{out_dir}/mentions", f"{out_dir}/late", f"{out_dir}/coverage"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ev, mt = feed_time("event_time"), feed_time("mention_time")
        on_time = ev.isNotNull() & mt.isNotNull() & (mt <= ev + F.expr(f"INTERVAL {int(lateness_days)} DAYS"))
        flagged = batch.withColumn("_ok", F.coalesce(on_time, F.lit(False))).persist()
        flagged.where(~F.col("_ok") & ev.isNotNull() & mt.isNotNull()).drop("_ok").write.mode("overwrite").parquet(f"{late}/batch={batch_id}")
        rows = flagged.where("_ok").drop("_ok").withColumn("day", F.to_date(ev))
        sinks.append_day_batch(rows, store, batch_id)
        days = sinks.touched_days(rows)
        flagged.unpersist()
        if days:
            stored = sinks.read_days(spark, store, days).drop("day")
            sinks.replace_days(coverage_for(stored, ec, urls, "event_time"), result)

    run_available(table_stream(spark, tables_dir, "mention_records", files_per_batch), handle, checkpoint)
    return spark.read.parquet(result).select("fips", "day", "total_mentions", "topic_mentions", "share")


def maintain_mention_coverage(spark: SparkSession, batch: DataFrame, batch_id: int, ec: DataFrame,
                              urls: DataFrame, store: str, result: str) -> None:
    """Store a batch of mentions by mention day and recompute the coverage of the days it touched."""
    rows = batch.withColumn("day", cov_ops.mention_day())
    sinks.append_day_batch(rows, store, batch_id)
    days = sinks.touched_days(rows)
    if days:
        stored = sinks.read_days(spark, store, days).drop("day")
        sinks.replace_days(coverage_for(stored, ec, urls, "mention_time"), result)


def stream_world_share(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str,
                       q: float = 0.05, topic: Topic = ENVIRONMENT, files_per_batch: int | None = None) -> DataFrame:
    """World daily topic share kept current: coverage by day is maintained incrementally and the
    (small) country-day table is re-trimmed and summed after each batch into a per-batch
    snapshot; the latest snapshot is the current series."""
    t = Tables(spark, tables_dir)
    ec, urls = _static_inputs(spark, t, out_dir, topic)
    store, cov, world = f"{out_dir}/mentions", f"{out_dir}/coverage", f"{out_dir}/world"
    cw = geo_ops.country_crosswalk(t.country_list, t.fips_codes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        maintain_mention_coverage(spark, batch, batch_id, ec, urls, store, cov)
        enriched = geo_ops.enrich_country_days(spark.read.parquet(cov), cw)
        world_rows = cov_ops.world_share(geo_ops.trim_low_volume(enriched, q))
        world_rows.write.mode("overwrite").parquet(f"{world}/batch={batch_id}")

    run_available(table_stream(spark, tables_dir, "mention_records", files_per_batch), handle, checkpoint)
    snapshots = spark.read.parquet(world)
    latest = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(F.broadcast(latest), "batch").select(
        "day", "total_mentions", "topic_mentions", "share", "share_sum")


def stream_daily_tone(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str,
                      topic: Topic = ENVIRONMENT, files_per_batch: int | None = None) -> DataFrame:
    """Daily mean topic tone kept current as mentions stream in (strict corpus static)."""
    t = Tables(spark, tables_dir)
    corpus = sinks.stored_once(spark, lambda: corpus_ops.strict_corpus(t.gkg, topic, corpus_ops.TONE_COLUMNS),
                               f"{out_dir}/_corpus")
    store, result = f"{out_dir}/mentions", f"{out_dir}/tone"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", cov_ops.mention_day())
        sinks.append_day_batch(rows, store, batch_id)
        days = sinks.touched_days(rows)
        if days:
            stored = sinks.read_days(spark, store, days).drop("day")
            daily = tone_ops.daily_mean_tone(tone_ops.summed_tone(stored, corpus))
            sinks.replace_days(daily, result)

    run_available(table_stream(spark, tables_dir, "mention_records", files_per_batch), handle, checkpoint)
    return spark.read.parquet(result).select("day", "mean_tone", "n")


CORPUS_COLUMNS = ["record_id", "published_ts", "source", "doc_url", "tone", "topic_themes", "lead_themes"]


def merge_corpus(rows: DataFrame, table: str) -> None:
    """Add corpus rows that the table lacks; it is partitioned by the month of their record id."""
    sinks.merge_rows(rows, table, "record_id", F.substring("record_id", 1, 6), period_of_key=True)


def stream_corpus_upsert(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str,
                         topic: Topic = ENVIRONMENT, files_per_batch: int | None = None) -> DataFrame:
    """Merge arriving strict-topic documents into the corpus table keyed by record_id."""
    table = f"{out_dir}/corpus"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_corpus(corpus_ops.strict_corpus(batch, topic, CORPUS_COLUMNS), table)

    run_available(table_stream(spark, tables_dir, "gkg_records", files_per_batch), handle, checkpoint)
    return spark.read.parquet(table).select(*CORPUS_COLUMNS)


def stream_daily_top_actors(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str,
                            max_rank: int = 99, topic: Topic = ENVIRONMENT,
                            files_per_batch: int | None = None) -> DataFrame:
    """Per-day actor ranks kept current as documents stream in; a repeated record counts once."""
    store, result = f"{out_dir}/corpus_by_day", f"{out_dir}/daily_top"
    cols = ["record_id", "published_ts", "persons", "organizations", "locations"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = corpus_ops.strict_corpus(batch, topic, cols).withColumn("day", F.to_date("published_ts"))
        rows = rows.where(F.col("day").isNotNull())
        sinks.append_day_batch(rows, store, batch_id)
        days = sinks.touched_days(rows)
        if days:
            stored = corpus_ops.distinct_records(sinks.read_days(spark, store, days).drop("day"))
            ranked = actor_ops.daily_top_actors(actor_ops.daily_actor_counts(stored), max_rank)
            sinks.replace_days(ranked, result)

    run_available(table_stream(spark, tables_dir, "gkg_records", files_per_batch), handle, checkpoint)
    return spark.read.parquet(result).select("kind", "day", "actor", "n", "rank")
