"""Monthly summaries: quantiles and overlaps stay within their errors, and months are added one by one."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswatch.operators import summaries as ops
from presswatch.plans import summaries
from presswatch.session import scratch_path
from tests.conftest import data_root
from tests.test_plans import _plan


def test_merged_quantiles_stay_within_one_percent_of_the_rank(spark):
    tones = spark.range(200_000).select(
        (F.col("id") % 3).alias("event_id"), F.expr("date'2016-01-15' + cast(id % 700 as int)").alias("day"),
        F.round(F.randn(1) * 3, 2).alias("tone")).checkpoint()
    isos = spark.createDataFrame([(0, "FR"), (1, "FR"), (1, "DE")], "event_id long, iso2 string")
    spread = {(r["iso2"], r["year"]): r for r in ops.tone_spread(
        ops.tone_summaries(tones, isos), F.year("month").alias("year")).collect()}
    rows = tones.join(isos, "event_id").selectExpr("iso2", "year(day) AS year", "tone").toPandas()
    assert len(spread) == 4
    for key, values in rows.groupby(["iso2", "year"])["tone"]:
        values, row = np.sort(values), spread[key]
        assert row["n"] == len(values)
        for percent in (10, 50, 90):
            first, last = (np.searchsorted(values, row[f"tone_p{percent}"], side) for side in ("left", "right"))
            assert first < last, "a quantile is one of the tones"
            assert first + 1 - 0.01 * len(values) - 1 <= percent / 100 * len(values) <= last + 0.01 * len(values) + 1


def test_overlap_of_many_articles_stays_within_three_percent(spark):
    mentions = spark.range(120_000).select(
        F.explode(F.expr("filter(array(1L, 2L), e -> id % 3 > 0 or e = 1)")).alias("event_id"),
        F.concat(F.lit("u"), "id").alias("doc_url"), F.expr("date'2016-01-01' + cast(id % 90 as int)").alias("day"))
    isos = spark.createDataFrame([(1, "DE"), (2, "FR"), (3, "IT")], "event_id long, iso2 string")
    again = mentions.withColumn("day", F.date_add("day", 31))  # the same articles in another month count once
    [row] = ops.covered_together(ops.article_summaries(mentions.union(again), isos)).collect()
    assert (row["iso2_a"], row["iso2_b"]) == ("DE", "FR")
    assert row["either"] == pytest.approx(120_000, rel=0.03) and row["both"] == pytest.approx(80_000, abs=3600)
    assert row["overlap"] == row["both"] / row["either"]


def test_months_added_one_by_one_give_the_whole(spark):
    tables, path = os.path.join(data_root(), "sf0.001"), scratch_path(spark, "tones")
    whole = summaries.country_tone_spread(spark, tables).select("iso2", "year", "n")
    months = [r["m"] for r in spark.read.parquet(f"{tables}/mention_records.parquet").where("mention_time LIKE '2015%'")
              .selectExpr("substr(mention_time, 1, 6) AS m").distinct().collect()]
    for month in [*months[:3], months[0]]:
        parts = summaries.country_tone_spread(spark, tables, month=month, target=path)
    stored = spark.read.schema(ops.TONE_SCHEMA).parquet(path)
    assert {f"{r['month']:%Y%m}" for r in stored.select("month").distinct().collect()} <= set(months[:3])
    assert 0 < parts.agg(F.sum("n")).first()[0] <= whole.where("year = 2015").agg(F.sum("n")).first()[0]


def test_adding_a_month_reads_only_its_mentions(spark):
    from presswatch.sources.tables import Tables
    mentions = summaries._mentions_of(Tables(spark, os.path.join(data_root(), "sf0.001")), "201506")
    assert "StringStartsWith(mention_time,201506)" in _plan(mentions)
