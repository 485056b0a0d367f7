"""Command line for the batch jobs, for ``spark-submit``.

    spark-submit --py-files presswatch.zip bin/presswatch_job.py JOB \\
        --input TABLES_DIR --output OUT_DIR [--topic environment|FILE.json|JSON] [--corpus DIR] [--mentions DIR] [--param key=value ...]

Each job reads the feed tables in TABLES_DIR (one ``<table>.parquet`` each) and
writes its result under OUT_DIR.  Streaming jobs keep their tables and their
progress under OUT_DIR and resume when run again.  Small aggregated results that people open by
hand are exported as one CSV file with a header; row-level results are written
as Parquet or multi-part CSV.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession

from presswatch.plans import (
    actors, comparisons, corpus, coverage, feeds, geo, graph, incremental, stats, stories, streams, study, summaries, tone,
)
from presswatch.session import build_session
from presswatch.sources import feeds as feed_ops
from presswatch.sources import sinks
from presswatch.sources.tables import Tables
from presswatch.streaming import jobs as stream_jobs
from presswatch.topic import StoredCorpus, StoredMentions, resolve_topic


def _accepted(fn: Callable, params: dict) -> dict:
    """The parameters for ``fn``; an error if it does not take one, rather than a result that ignores it."""
    known = inspect.signature(fn).parameters
    start = params.get("topic")
    taken = known["topic"].annotation if "topic" in known else ""
    if isinstance(start, (StoredCorpus, StoredMentions)) and taken != "AnyCorpus" and type(start).__name__ not in taken:
        raise ValueError(f"{fn.__name__} does not start from a stored corpus or stored mentions")
    unknown = [k for k in params if k not in known and not (k == "topic" and params[k] == resolve_topic(None))]
    if unknown:
        raise ValueError(f"{fn.__name__} takes no parameter {', '.join(unknown)}")
    return {k: v for k, v in params.items() if k in known}


def _call(fn: Callable, spark: SparkSession, tables_dir: str, params: dict):
    return fn(spark, tables_dir, **_accepted(fn, params))


def _csv_single(fn, sort_by=None):
    def run(spark, tables_dir, out, params):
        sinks.export_single_csv(_call(fn, spark, tables_dir, params), out, sort_by)
    return run


def _parquet(fn):
    def run(spark, tables_dir, out, params):
        sinks.write_stage(_call(fn, spark, tables_dir, params), out)
    return run


def _top_actors(spark, tables_dir, out, params):
    ranked = _call(actors.top_actors, spark, tables_dir, params).checkpoint()
    for kind in ("person", "organization", "location"):
        sinks.export_single_csv(ranked.where(ranked["kind"] == kind), f"{out}/{kind}", ["rank"])


def _watchlist(spark, tables_dir, out, params):
    sinks.export_csv(_call(actors.watchlist_documents, spark, tables_dir, params), out)


def _build_corpus(spark, tables_dir, out, params):
    from presswatch.operators import corpus as ops
    t = Tables(spark, tables_dir)
    topic = params.get("topic")
    docs = ops.located_broad_corpus(t.gkg, t.domains, topic)
    sinks.write_stage(docs, f"{out}/documents")
    stored = spark.read.parquet(f"{out}/documents")
    sinks.write_stage(ops.topic_mentions(t.mentions, stored), f"{out}/mentions")
    sinks.write_stage(ops.topic_events(t.events, spark.read.parquet(f"{out}/mentions")), f"{out}/events")


def _load_feeds(spark, tables_dir, out, params):
    """The kept lines of table ``feed_lines`` become tables under ``tables``, a folder that every job can read."""
    feed_ops.write_tables(feed_ops.judge_lines(Tables(spark, tables_dir).feed_lines), out)


def _load_feed_files(spark, tables_dir, out, params):
    """Here --input is a folder (or glob) of raw feed files rather than a tables folder."""
    feed_ops.write_tables(feed_ops.judge_lines(feed_ops.read_feed_files(spark, tables_dir)), out)


def _raw_feeds_to_coverage(spark, tables_dir, out, params):
    """From a folder of raw feed files to tables, rejected lines and the coverage by actor country."""
    _load_feed_files(spark, tables_dir, out, params)
    JOBS["coverage_by_actor_country"](spark, f"{out}/tables", f"{out}/coverage", params)


def _merge(fn):
    """A job that writes its tables under the output folder itself, merging them into earlier ones if it can."""
    def run(spark, tables_dir, out, params):
        fn(spark, tables_dir, target=out, **_accepted(fn, params))
    return run


def _daily_feed_update(spark, tables_dir, out, params):
    """Merge a folder of raw feed files into the tables under ``tables`` and add the report of each day."""
    judged = feed_ops.judge_lines(feed_ops.read_feed_files(spark, tables_dir))
    feed_ops.merge_feed_days(judged, f"{out}/tables").write.mode("append").parquet(f"{out}/report")
    feed_ops.quarantine(judged).write.mode("append").parquet(f"{out}/quarantine")


def _quarantine(spark, tables_dir, out, params):
    judged = feed_ops.judge_lines(Tables(spark, tables_dir).feed_lines)
    sinks.write_stage(feed_ops.quarantine(judged), f"{out}/lines")
    sinks.export_single_csv(feed_ops.quarantine_summary(judged), f"{out}/summary", ["file_name", "reason"])


def _stream(fn):
    def run(spark, tables_dir, out, params):
        fn(spark, tables_dir, f"{out}/tables", f"{out}/_checkpoint", **_accepted(fn, params))
    return run


JOBS = {
    "strict_topic_corpus": _parquet(corpus.strict_topic_corpus),
    "build_topic_corpus": _build_corpus,
    "coverage_by_actor_country": _csv_single(coverage.coverage_by_actor_country, ["fips", "day"]),
    "coverage_by_publisher_country": _csv_single(coverage.coverage_by_publisher_country, ["fips", "country", "day"]),
    "top_actors": _top_actors,
    "daily_top_actors": _csv_single(actors.daily_top_actors, ["kind", "day", "rank", "actor"]),
    "watchlist_documents": _watchlist,
    "daily_median_tone": _parquet(tone.daily_median_tone),
    "tone_by_actor_country": _parquet(tone.tone_by_actor_country),
    "tone_by_publisher_country": _parquet(tone.tone_by_publisher_country),
    "load_feeds": _load_feeds,
    "load_feed_files": _load_feed_files,
    "feed_quarantine_summary": _quarantine,
    "daily_feed_update": _daily_feed_update,
    "raw_feeds_to_coverage": _raw_feeds_to_coverage,
    "merge_gkg_records": _merge(incremental.merge_gkg_records),
    "merge_event_records": _merge(incremental.merge_event_records),
    "topic_study": _merge(study.topic_study),
    "mention_store": _merge(coverage.mention_store),
    "country_tone_spread": _merge(summaries.country_tone_spread),
    "countries_covered_together": _merge(summaries.countries_covered_together),
    "refresh_coverage_incremental": _merge(incremental.refresh_coverage_incremental),
}

# Streaming jobs keep their tables and progress under the output folder, so
# running the same command again resumes after the last committed batch.
for _name in ("ingest_feed_batches", "stream_coverage_by_actor_country", "stream_world_share",
              "stream_corpus_upsert", "stream_daily_tone", "stream_daily_top_actors"):
    JOBS[_name] = _stream(getattr(stream_jobs, _name))

# Every other named job writes its result as Parquet.
for _module in (comparisons, corpus, coverage, geo, tone, actors, graph, stats, stories, feeds, incremental, streams):
    for _name, _fn in inspect.getmembers(_module, inspect.isfunction):
        params_ = list(inspect.signature(_fn).parameters)
        if params_[:2] == ["spark", "tables_dir"] and not _name.startswith("_") and _name not in JOBS:
            JOBS[_name] = _parquet(_fn)


# Parameters that take several values, separated by commas.
LISTS = ("iso2",)


def parse_params(items: list[str]) -> dict:
    out = {}
    for item in items:
        key, _, value = item.partition("=")
        if "," in value or key in LISTS:
            out[key] = [part for part in value.split(",") if part]
            continue
        for cast in (int, float):
            try:
                value = cast(value)
                break
            except ValueError:
                continue
        if value in ("true", "false"):
            value = value == "true"
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one news-coverage job over a folder of feed tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder to write the result under")
    parser.add_argument("--topic", default="environment", help="topic name, JSON object or JSON file")
    parser.add_argument("--corpus", help="a stored strict corpus to start from, in place of a topic")
    parser.add_argument("--mentions", help="stored mentions of that topic or corpus, to start from in place of the feed's")
    parser.add_argument("--param", action="append", default=[], help="job parameter key=value")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"presswatch-{args.job}", args.master)
    topic = StoredCorpus(args.corpus) if args.corpus else resolve_topic(args.topic)
    if args.mentions:
        topic = StoredMentions(args.mentions, topic)
    JOBS[args.job](spark, args.input, args.output, {"topic": topic, **parse_params(args.param)})


if __name__ == "__main__":
    main()
