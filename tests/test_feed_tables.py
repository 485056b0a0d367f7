"""From raw feed lines to tables that the jobs read, at once and day by day."""

from __future__ import annotations

import os

from presswatch.plans.corpus import strict_topic_corpus
from presswatch.plans.coverage import coverage_by_actor_country
from presswatch.plans.geo import country_pooled_share
from presswatch.plans.tone import daily_median_tone
from presswatch.sources import feeds
from presswatch.topic import StoredCorpus, Topic
from tests.compare import rows
from tests.conftest import data_root


def line(size: int, fields: dict[int, str]) -> str:
    return "\t".join(fields.get(i, "") for i in range(size))


def document(number: int, url: str, themes: str) -> str:
    return line(27, {0: f"20160101000000-{number}", 1: "20160101000000", 4: url, 7: themes})


def mention(event: int, url: str, confidence: int = 50) -> str:
    return line(16, {0: str(event), 1: "20160101000000", 2: "20160102000000", 5: url, 11: str(confidence)})


def judged(spark, files: dict[str, list[str]]):
    """Made-up feed files, judged."""
    lines = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return feeds.judge_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))


def test_from_raw_lines_to_coverage(spark, tmp_path):
    files = {
        "20160101000000.gkg.csv": [document(1, "http://a.test/1", "ENV_COAL;TAX;"), document(2, "http://a.test/2", "TAX;")],
        "20160101000000.export.CSV": [line(61, {0: "7", 37: "FR", 45: "SP"}), line(61, {0: "8", 37: "FR"}), "too\tshort"],
        "20160102000000.mentions.CSV": [mention(7, "http://a.test/1"), mention(7, "http://a.test/1"),
                                        mention(7, "http://a.test/2"), mention(8, "http://a.test/1"), mention(9, "http://a.test/1")],
    }
    tables = feeds.write_tables(judged(spark, files), str(tmp_path))
    got = {r.fips: (str(r.day), r.total_mentions, r.topic_mentions) for r in coverage_by_actor_country(spark, tables).collect()}
    assert got == {"FR": ("2016-01-02", 3, 2), "SP": ("2016-01-02", 2, 1), None: ("2016-01-02", 1, 1)}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "quarantine")).select("reason", "line").collect()] == [
        ("field_count", "too\tshort")]


def test_days_merge_once(spark, tmp_path):
    first = {"20160101000000.gkg.csv": [document(1, "http://a.test/old", ""), document(2, "http://a.test/2", "")],
             "20160101000000.mentions.CSV": [mention(7, "http://a.test/1")]}
    second = {"20160102000000.gkg.csv": [document(1, "http://a.test/new", ""), document(3, "http://a.test/3", "")]}
    target = str(tmp_path)

    def merge(files):
        report = {(str(r.day), r.feed): (r.kept, r.added, r.stored) for r in feeds.merge_feed_days(judged(spark, files), target).collect()}
        table = spark.read.parquet(f"{target}/gkg_records.parquet")
        return report, {r.record_id[-1]: r.doc_url[-3:] for r in table.collect()}

    assert merge(first) == ({("2016-01-01", "gkg"): (2, 2, 2), ("2016-01-01", "mentions"): (1, 1, 1)}, {"1": "old", "2": "t/2"})
    newest = {"1": "new", "2": "t/2", "3": "t/3"}
    assert merge(second) == ({("2016-01-02", "gkg"): (2, 1, 3)}, newest)
    files = sorted(str(p) for p in tmp_path.rglob("*.parquet"))
    assert merge(first)[1] == merge(second)[1] == newest
    assert sorted(str(p) for p in tmp_path.rglob("*.parquet")) == files  # nothing was written again


def test_jobs_start_from_a_stored_corpus(spark, tmp_path, capsys):
    tables, path = os.path.join(data_root(), "sf0.01"), str(tmp_path / "corpus")
    strict_topic_corpus(spark, tables).write.parquet(path)
    for job in (coverage_by_actor_country, daily_median_tone):
        from_corpus = job(spark, tables, topic=StoredCorpus(path))
        from_corpus.explain()
        assert "gkg_records" not in capsys.readouterr().out
        a, b = from_corpus.toPandas(), job(spark, tables).toPandas()
        assert rows(a, a.columns) == rows(b, b.columns)


def test_another_topic_changes_country_shares(spark):
    tables = os.path.join(data_root(), "sf0.01")
    nothing = Topic("none", ("NO_SUCH_THEME",), ("NO_SUCH_THEME",))
    assert {r.topic_mentions for r in country_pooled_share(spark, tables, topic=nothing).collect()} == {0}
    assert sum(r.topic_mentions for r in country_pooled_share(spark, tables).collect()) > 0
