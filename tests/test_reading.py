"""Reading tables, lookups and raw lines as they come."""

from __future__ import annotations

import pytest

from presswatch import cli
from presswatch.functions.columns import doc_tone
from presswatch.operators.stats import volume_histogram
from presswatch.sources import feeds
from presswatch.sources.tables import read_lookup_csv
from presswatch.streaming.runner import run_available, table_stream


def test_stream_resumes_on_a_folder_of_files(spark, tmp_path):
    table, seen = str(tmp_path / "tables" / "lines.parquet"), []

    def run():
        stream = table_stream(spark, str(tmp_path / "tables"), "lines")
        run_available(stream, lambda batch, _: seen.extend(r.id for r in batch.collect()), str(tmp_path / "progress"))

    spark.range(3).write.parquet(table)
    run()
    spark.range(3, 5).write.mode("append").parquet(table)
    run()
    assert sorted(seen) == [0, 1, 2, 3, 4]


def test_stream_reads_a_table_of_one_file(spark, tmp_path):
    spark.range(3).toPandas().to_parquet(tmp_path / "lines.parquet")
    seen = []
    run_available(table_stream(spark, str(tmp_path), "lines"), lambda batch, _: seen.append(batch.count()), str(tmp_path / "progress"))
    assert sum(seen) == 3


def test_lookup_columns_go_by_name(spark, tmp_path):
    path = tmp_path / "countries.csv"
    path.write_text("iso3;number;country;region;iso2\nNAM;12;Invented;Middle;NA\n")  # made-up row
    assert tuple(read_lookup_csv(spark, str(path), "country_list").first()) == ("Invented", "NA", "NAM", "Middle")


def test_tone_takes_plain_numbers_only(spark):
    values = ["-1.5,2", "3", "1e1", "NaN,1", "Infinity", "1.5d", "", "n/a", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")
    assert [r[0] for r in rows.select(doc_tone("v")).collect()] == [-1.5, 3.0, 10.0] + [None] * 6


def test_rejected_lines_keep_their_text(spark):
    lines = spark.createDataFrame([("20170101000000.gkg.csv", 1, "\r\r"), ("20170101000000.gkg.csv", 2, "\r")],
                                  "file_name string, line_no long, line string")
    found = {r.line_no: (r.reason, r.line) for r in feeds.quarantine(feeds.judge_lines(lines)).collect()}
    assert found == {1: ("field_count", "\r\r"), 2: ("blank", "\r")}  # one carriage return is taken off, not two


def test_last_blank_line_counts(spark, tmp_path):
    (tmp_path / "20170101000000.gkg.csv").write_text("a\n\n")
    assert [r.line for r in feeds.read_feed_files(spark, str(tmp_path)).orderBy("line_no").collect()] == ["a", ""]


def test_histogram_edge_belongs_to_the_upper_bin(spark):
    rows = spark.createDataFrame([(0.0,), (7.0,), (14.0,)], "v double")
    assert sorted(r.bin for r in volume_histogram(rows, "v", 50).collect()) == [1, 26, 50]


def test_parameters():
    assert cli.parse_params(["iso2=FR", "k=5"]) == {"iso2": ["FR"], "k": 5}
    with pytest.raises(ValueError, match="kk"):
        cli._accepted(lambda spark, tables_dir, k=1: None, {"kk": 2})
