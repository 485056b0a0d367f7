"""Stored mentions: jobs give the same results from them, and mentions that arrive later can be added."""

import os

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from presswatch.operators import mention_store as store
from presswatch.plans import coverage, geo, tone
from presswatch.session import scratch_path
from presswatch.sources.tables import Tables
from presswatch.topic import StoredMentions
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.test_plans import _plan

JOBS = [coverage.coverage_by_actor_country, coverage.coverage_by_publisher_country, coverage.overall_topic_share,
        tone.tone_by_actor_country, tone.daily_mean_tone, tone.daily_median_tone, tone.country_timeline,
        geo.country_median_share]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stored(spark, request):
    tables, path = os.path.join(data_root(), request.param), scratch_path(spark, "mentions")
    coverage.mention_store(spark, tables, target=path)
    return tables, StoredMentions(path)


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_jobs_give_the_same_from_stored_mentions(spark, stored, job):
    tables, mentions = stored
    assert_same_rows(job(spark, tables, topic=mentions).toPandas(), job(spark, tables).toPandas())


def test_coverage_and_tone_from_stored_mentions_join_nothing(spark, stored):
    tables, mentions = stored
    for job in (coverage.coverage_by_actor_country, tone.tone_by_actor_country, tone.daily_mean_tone):
        assert "Join" not in _plan(job(spark, tables, topic=mentions))


def test_mentions_added_in_parts_and_again_are_stored_once(spark, stored):
    tables, whole = stored
    t, path = Tables(spark, tables), scratch_path(spark, "mentions")
    corpus = spark.createDataFrame([], "doc_url string, tone double")
    for part in ("event_id % 2 = 0", "event_id % 3 > 0", "event_id % 3 = 0"):
        store.add_mentions(t.mentions.where(part), t.events, corpus, path)
    files = set(store.read_store(spark, path).inputFiles())
    store.add_mentions(t.mentions, t.events, corpus, path)
    assert set(store.read_store(spark, path).inputFiles()) == files
    keep = [*t.mentions.columns, "mention_ts", "actor_countries"]
    assert_same_rows(*(store.read_store(spark, table).select(keep).toPandas() for table in (path, whole.path)))


def test_a_store_of_no_mentions_is_empty(spark, stored):
    t, path = Tables(spark, stored[0]), scratch_path(spark, "mentions")
    store.add_mentions(t.mentions.limit(0), t.events, t.gkg.selectExpr("doc_url", "0D AS tone"), path)
    assert store.coverage_by_actor_country(store.read_store(spark, path)).count() == 0


def test_copies_and_mentions_without_event_or_url_are_stored_once_in_one_grouping(spark, stored, monkeypatch):
    t, path, plans = Tables(spark, stored[0]), scratch_path(spark, "mentions"), []
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args: plans.append(_plan(self._df)) or parquet(self, *args))
    # Invented mentions: (event, time, URL), two of them delivered twice.
    told = [(1, "20160105101500", "a.org/1"), (1, "20160105101500", "a.org/1"), (1, "20160105101500", None), (None, "x", "a.org/1"),
            (None, None, None), (None, None, None), (2, "20160205101500", "b.org/2")]
    mentions = spark.createDataFrame(told, "event_id long, mention_time string, doc_url string").selectExpr(
        *[c if c in ("event_id", "mention_time", "doc_url") else f"CAST(NULL AS {t.mentions.schema[c].dataType.simpleString()}) AS {c}"
          for c in t.mentions.columns])
    events = spark.createDataFrame([(1, "US", None), (1, "US", "FR"), (None, "US", "US")],
                                   "event_id long, actor1_geo_country string, actor2_geo_country string")
    corpus = spark.createDataFrame([("a.org/1", 1.5), ("a.org/1", None), ("a.org/1", 2.0), (None, 9.0)], "doc_url string, tone double")
    store.add_mentions(mentions, events, corpus, path)
    found = store.read_store(spark, path).select("event_id", "doc_url", "is_topic", "tone_count", "tone_sum", "actor_countries")
    usual = ["FR", "US", None]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "a.org/1", True, 2, 3.5, usual), (1, None, False, 0, None, usual), (None, "a.org/1", True, 2, 3.5, None),
         (None, None, False, 0, None, None), (2, "b.org/2", False, 0, None, None)], key=str)
    assert len(plans) == 1 and "max(struct(" not in plans[0]
