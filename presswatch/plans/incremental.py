"""Batch-incremental jobs: keyed merges of delivered batches and touched-day coverage refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.operators import corpus as corpus_ops
from presswatch.operators import coverage as cov_ops
from presswatch.plans.coverage import COVERAGE_BY_ACTOR_COUNTRY_SQL
from presswatch.session import scratch_path
from presswatch.sources import sinks
from presswatch.sources.tables import Tables
from presswatch.streaming.jobs import coverage_for
from presswatch.topic import ENVIRONMENT, Topic

GKG_COLUMNS = ["record_id", "published_at", "source_collection", "source", "doc_url", "counts", "themes",
               "locations", "persons", "organizations", "tone_raw", "gcam", "translation_info"]
EVENT_COLUMNS = ["event_id", "event_day", "actor1_name", "actor2_name", "actor1_geo_country", "actor2_geo_country",
                 "action_geo_country", "event_code", "goldstein", "num_mentions", "avg_tone", "date_added"]


def batch_labels(df: DataFrame, label: Column) -> list:
    """The distinct delivery-batch labels of a table (bounded by the number of batches)."""
    return sorted((r["b"] for r in df.select(label.alias("b")).distinct().collect()),
                  key=lambda v: (v is None, v))


def merge_records(batch: DataFrame, target: str) -> None:
    """Merge documents into the table at ``target``; it is partitioned by their month."""
    sinks.merge_rows(batch.select(*GKG_COLUMNS), target, "record_id", F.substring("record_id", 1, 6), period_of_key=True)


def merge_events(batch: DataFrame, target: str) -> None:
    """Merge events into the table at ``target``; it is partitioned by the month they were added."""
    sinks.merge_rows(batch.select(*EVENT_COLUMNS), target, "event_id", F.substring(F.col("date_added").cast("string"), 1, 6))


def year_of(time: str) -> Column:
    """The leading year of a feed time or record id, by which these jobs split tables into batches."""
    return F.substring(F.col(time).cast("string"), 1, 4)


def merge_gkg_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the documents, one year after the other, into the table at ``target`` (new if not given)."""
    gkg, target = Tables(spark, tables_dir).gkg, target or scratch_path(spark, "merge_gkg_records")
    for year in batch_labels(gkg, year_of("record_id")):
        merge_records(gkg.where(year_of("record_id").eqNullSafe(F.lit(year))), target)
    return spark.read.parquet(target).select(*GKG_COLUMNS)


def merge_event_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the events, one year after the other, into the table at ``target`` (new if not given)."""
    events, target = Tables(spark, tables_dir).events, target or scratch_path(spark, "merge_event_records")
    for year in batch_labels(events, year_of("date_added")):
        merge_events(events.where(year_of("date_added").eqNullSafe(F.lit(year))), target)
    return spark.read.parquet(target).select(*EVENT_COLUMNS)


def refresh_coverage(mentions: DataFrame, events: DataFrame, gkg: DataFrame, batch: str, target: str,
                     topic: Topic = ENVIRONMENT) -> None:
    """Bring the coverage in folder ``target`` up to date with a batch of mentions, events and documents.

    Recomputed are the days that the batch can change: those of its mentions, and those of earlier mentions of its
    events and topic articles.  ``batch`` names the batch; giving one again replaces what it brought.
    """
    spark = mentions.sparkSession
    arrived = {"mentions": mentions.withColumn("day", cov_ops.mention_day()).withColumn("month", F.trunc("day", "month")),
               "events": cov_ops.event_countries(events), "urls": corpus_ops.strict_topic_urls(gkg, topic)}
    for name, rows in arrived.items():
        parts = ["batch", "month"] if name == "mentions" else ["batch"]
        (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").options(**sinks.DYNAMIC).partitionBy(*parts)
         .parquet(f"{target}/{name}"))
    stored = {name: spark.read.schema(rows.withColumn("batch", F.lit(batch)).schema).parquet(f"{target}/{name}")
              for name, rows in arrived.items()}
    new = {name: rows.where(F.col("batch") == batch) for name, rows in stored.items()}
    days = (new["mentions"].select("day")
            .union(stored["mentions"].join(new["events"], "event_id", "left_semi").select("day"))
            .union(stored["mentions"].join(new["urls"], "doc_url", "left_semi").select("day")).distinct().checkpoint())
    months = [r["month"] for r in days.select(F.trunc("day", "month").alias("month")).distinct().collect()]
    if not months:
        return
    touched = F.broadcast(days.select(F.col("day").alias("touched")))  # a row per calendar day
    in_months = F.col("month").isin([m for m in months if m]) | (F.lit(None in months) & F.col("month").isNull())
    again = (stored["mentions"].where(in_months).join(touched, F.col("day").eqNullSafe(F.col("touched")), "left_semi")
             .drop("day", "month", "batch"))
    result = coverage_for(again, stored["events"].select("event_id", "fips").distinct(),
                          corpus_ops.strict_urls(stored["urls"]), "mention_time")
    sinks.replace_rows_of_days(result, days, f"{target}/coverage")


def refresh_coverage_incremental(spark: SparkSession, tables_dir: str, target: str | None = None,
                                 topic: Topic = ENVIRONMENT) -> DataFrame:
    """Coverage by actor country, kept up to date while mentions, events and documents arrive year by year."""
    t, target = Tables(spark, tables_dir), target or scratch_path(spark, "refresh_coverage_incremental")
    times = [(t.mentions, "mention_time"), (t.events, "date_added"), (t.gkg, "record_id")]
    years = {year for table, time in times for year in batch_labels(table, year_of(time))}
    for year in sorted(years, key=lambda y: (y is None, y)):
        refresh_coverage(*[table.where(year_of(time).eqNullSafe(F.lit(year))) for table, time in times],
                         f"year {year}", target, topic)
    return spark.read.parquet(f"{target}/coverage").select("fips", "day", "total_mentions", "topic_mentions", "share")


# After the last batch the stored tables equal the batch results over all input.

MERGE_GKG_RECORDS_SQL = "SELECT DISTINCT " + ", ".join(GKG_COLUMNS) + " FROM gkg_records"
MERGE_EVENT_RECORDS_SQL = "SELECT DISTINCT " + ", ".join(EVENT_COLUMNS) + " FROM event_records"
REFRESH_COVERAGE_INCREMENTAL_SQL = COVERAGE_BY_ACTOR_COUNTRY_SQL
