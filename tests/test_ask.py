"""SQL over named tables and topics returns what the jobs return."""

import os

import pytest

from presswatch.plans import ask, coverage, geo, tone
from presswatch.sources.tables import Tables
from presswatch.topic import ENVIRONMENT, Topic
from tests.compare import rows
from tests.conftest import data_root


def same(a, b):
    pa, pb = a.toPandas(), b.toPandas()
    assert len(pa) and sorted(pa.columns) == sorted(pb.columns)
    assert rows(pa, pa.columns) == rows(pb[pa.columns], pa.columns)


def keys(topic):
    return "array(" + ", ".join(f"'{k}'" for k in topic.keys) + ")"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_results_for_a_topic_in_the_statement(spark, folder):
    tables = os.path.join(data_root(), folder)
    ask.register(spark, tables)
    assert spark.sql("SELECT count(*) FROM gkg_records").first()[0] == Tables(spark, tables).gkg.count()
    for topic in (ENVIRONMENT, Topic("one", (), ENVIRONMENT.keys[1:2])):
        same(spark.sql(f"SELECT * FROM coverage_by_actor_country({keys(topic)})"),
             coverage.coverage_by_actor_country(spark, tables, topic))
        found = spark.sql(f"SELECT fips, day, round(mean_tone, 6) AS tone, n FROM tone_by_actor_country({keys(topic)})")
        same(found, tone.tone_by_actor_country(spark, tables, topic).selectExpr("fips", "day", "round(mean_tone, 6) AS tone", "n"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_country_topics(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = ask.sql_country_topics(spark, tables).toPandas()
    assert set(got["topic"]) == set(ENVIRONMENT.keys) and not got.duplicated(["iso2", "topic"]).any()
    for key in ENVIRONMENT.keys[1:4]:
        days = geo.viewpoint_country_days(Tables(spark, tables), topic=Topic(key, (), (key,))).toPandas()
        want = days.groupby("iso2")[["total_mentions", "topic_mentions"]].sum()
        mine = got[got["topic"] == key].set_index("iso2").sort_index()
        assert mine[["total_mentions", "topic_mentions"]].astype(int).equals(want.astype(int).sort_index())
        world = want["topic_mentions"].sum() / want["total_mentions"].sum()
        for r in mine.itertuples():
            assert r.world_share == pytest.approx(world)
            if r.total_mentions:
                assert r.share == pytest.approx(r.topic_mentions / r.total_mentions)
                assert not world or r.lift == pytest.approx(r.share / world)
