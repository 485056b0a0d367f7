"""Upserts are idempotent and order-free; streams resume without loss or repeats."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from presswatch.functions import feed_time
from presswatch.plans import corpus as corpus_plans
from presswatch.plans.incremental import EVENT_COLUMNS, merge_events, merge_records
from presswatch.sources.sinks import merge_rows
from presswatch.streaming import jobs
from presswatch.operators import corpus as corpus_ops
from presswatch.operators import coverage as cov_ops
from tests.compare import rows
from tests.conftest import data_root
from tests.test_plans import _plan


EVENT_FIELDS = [(c, "double" if c in ("goldstein", "avg_tone") else "bigint" if c in ("event_id", "num_mentions", "date_added")
                 else "string") for c in EVENT_COLUMNS]


def _same(a, b):
    pa, pb = a.toPandas(), b.toPandas()
    return rows(pa, pa.columns) == rows(pb[pa.columns], pa.columns)


def test_changed_events_replace_their_earlier_copy(spark):
    table = tempfile.mkdtemp(prefix="merge-", dir="/tmp") + "/events"

    def merge(*events):
        merge_events(spark.createDataFrame(
            [(i, added, n) for i, added, n in events], "event_id long, date_added long, num_mentions long")
            .select(*[F.col(c) if c in ("event_id", "date_added", "num_mentions") else F.lit(None).cast(kind).alias(c)
                      for c, kind in EVENT_FIELDS]), table)
        return sorted((tuple(r) for r in spark.read.parquet(table).select("event_id", "date_added", "num_mentions").collect()),
                      key=str)

    merge((1, 20150301000000, 5), (2, 20150301000000, 1), (None, None, 3))
    want = [(1, 20150401000000, 9), (2, 20150301000000, 1), (3, 20150402000000, 2), (None, None, 3)]
    again = (1, 20150401000000, 9), (3, 20150402000000, 2), (3, 20150402000000, 2), (None, None, 3)
    assert merge(*again) == want
    files = sorted(spark.read.parquet(table).inputFiles())
    assert merge(*again) == want
    assert sorted(spark.read.parquet(table).inputFiles()) == files  # nothing written
    assert merge((None, None, 4)) == want[:3] + [(None, None, 4)]


def test_merge_works_a_batch_out_once(spark, monkeypatch):
    table, read, written = tempfile.mkdtemp(prefix="merge-", dir="/tmp") + "/t", [], []
    frame, parquet = type(spark.range(1)), DataFrameWriter.parquet
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda self: read.append(_plan(self)) or collect(self))
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: written.append(path) or parquet(self, path))

    def merge(*rows, **options):
        read.clear(), written.clear()
        batch = spark.createDataFrame(rows, "id string, text string")
        merge_rows(batch, table, "id", F.substring("id", 1, 6), **options)
        assert not any("max(struct(" in plan for plan in read)
        return sorted((tuple(r) for r in collect(spark.read.parquet(table).select("id", "text"))), key=str)

    want = [("201501-a", "x"), ("201501-b", None)]
    assert merge(*want, want[0], period_of_key=True) == want
    for options in ({"period_of_key": True}, {}):
        month = "201502" if options else "201503"
        more = [(f"{month}-a", "y"), (f"{month}-b", "z")]
        want += more
        assert merge(*more, more[1], **options) == want and written == [table]  # no step between
        assert merge(*more, **options) == want
    want = [*want[:-1], ("201503-b", "zz"), (None, "n")]
    assert merge((None, "m"), (None, "n"), ("201503-b", "zz"), ("201503-b", None), period_of_key=True) == sorted(want, key=str)
    assert merge((None, "n"), period_of_key=True) == sorted(want, key=str)
    assert merge(period_of_key=True) == sorted(want, key=str)


def test_upsert_twice_and_any_order(spark):
    tables = os.path.join(data_root(), "odd")
    gkg = spark.read.parquet(f"{tables}/gkg_records.parquet")
    parts = [gkg.where(F.substring("record_id", 1, 4) == y) for y in ("2015", "2016", "2017")]
    rest = gkg.where(~F.substring("record_id", 1, 4).isin("2015", "2016", "2017"))
    out1 = tempfile.mkdtemp(prefix="up1-", dir="/tmp") + "/t"
    out2 = tempfile.mkdtemp(prefix="up2-", dir="/tmp") + "/t"
    for p in parts + [rest, parts[0]]:
        merge_records(p, out1)
    for p in [rest] + parts[::-1]:
        merge_records(p, out2)
    cols = gkg.columns
    a, b = spark.read.parquet(out1).select(*cols), spark.read.parquet(out2).select(*cols)
    assert a.count() == gkg.select("record_id").distinct().count()
    assert _same(a, b) and _same(a, gkg.distinct())


def _split_table(src: str, name: str, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    table = pq.read_table(f"{src}/{name}.parquet")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


def test_stream_restart_gives_same_corpus(spark):
    src = os.path.join(data_root(), "sf0.01")
    folder = _split_table(src, "gkg_records", 4)
    staging = tempfile.mkdtemp(prefix="arrive-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    files = sorted(os.listdir(folder))
    schema = spark.read.parquet(f"{src}/gkg_records.parquet").schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(staging)
        table = f"{base}/out/corpus"

        def handle(batch, batch_id):
            jobs.merge_corpus(corpus_ops.strict_corpus(batch, corpus_plans.ENVIRONMENT, jobs.CORPUS_COLUMNS), table)

        from presswatch.streaming.runner import run_available
        run_available(stream, handle, f"{base}/checkpoint")
        return spark.read.parquet(table).select(*jobs.CORPUS_COLUMNS)

    for f in files[:2]:
        os.link(f"{folder}/{f}", f"{staging}/{f}")
    run()
    for f in files[2:]:
        os.link(f"{folder}/{f}", f"{staging}/{f}")
    got = run()
    again = run()
    want = corpus_plans.strict_topic_corpus(spark, src).select(*jobs.CORPUS_COLUMNS)
    assert _same(got, want) and _same(again, want)


def test_stream_coverage_matches_batch_over_counted_rows(spark):
    src = os.path.join(data_root(), "sf0.01")
    base = tempfile.mkdtemp(prefix="cov-", dir="/tmp")
    got = jobs.stream_coverage_by_actor_country(spark, src, f"{base}/out", f"{base}/ck")
    m = spark.read.parquet(f"{src}/mention_records.parquet")
    ev, mt = feed_time("event_time"), feed_time("mention_time")
    counted = m.where(ev.isNotNull() & mt.isNotNull() & (mt <= ev + F.expr("INTERVAL 3 DAYS")))
    events = spark.read.parquet(f"{src}/event_records.parquet")
    urls = corpus_ops.strict_urls(corpus_ops.strict_corpus(spark.read.parquet(f"{src}/gkg_records.parquet"),
                                                           corpus_plans.ENVIRONMENT))
    want = cov_ops.coverage_by_actor_country(counted, events, urls, day_col="event_time")
    assert _same(got, want)
    late = spark.read.parquet(f"{base}/out/late")
    assert late.count() + counted.count() == m.where(ev.isNotNull() & mt.isNotNull()).count()
