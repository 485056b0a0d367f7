"""Raw feed parsing: field counts, numeric checks, quotes, and projection independence.

The feed lines below are made up for the tests.
"""

from presswatch.sources import feeds


def _mention_line(*, n=16, event="7", tone="1.5", source='"quoted.example'):
    fields = [event, "20150301101500", "20150302101500", "1", source, "https://q.example/1",
              "1", "2", "3", "4", "1", "90", "1000", tone, "", ""]
    fields = (fields + [""] * n)[:n]
    return "\t".join(fields)


def test_reasons_and_projection(spark):
    lines = [
        ("20150301101500.mentions.CSV", 1, _mention_line()),
        ("20150301101500.mentions.CSV", 2, _mention_line(n=13)),
        ("20150301101500.mentions.CSV", 3, _mention_line(n=18)),
        ("20150301101500.mentions.CSV", 4, _mention_line(event="x7")),
        ("20150301101500.mentions.CSV", 5, _mention_line(tone="1e5")),
        ("20150301101500.mentions.CSV", 6, ""),
        ("20150301101500.mentions.CSV", 7, _mention_line() + "\r"),
        ("20150301101500.mentions.CSV", 8, _mention_line(event="3\r")),
        ("20150301101500.other.txt", 1, "a\tb"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    judged = feeds.judge_lines(df)
    reasons = {(r["file_name"][-4:], r["line_no"]): r["reason"] for r in judged.collect()}
    assert reasons[(".CSV", 1)] is None and reasons[(".CSV", 7)] is None
    assert reasons[(".CSV", 2)] == "field_count" and reasons[(".CSV", 3)] == "field_count"
    assert reasons[(".CSV", 4)] == "bad_number" and reasons[(".CSV", 5)] == "bad_number"
    assert reasons[(".CSV", 8)] == "bad_number"
    assert reasons[(".CSV", 6)] == "blank"
    assert reasons[(".txt", 1)] == "unknown_feed"
    parsed = feeds.parse_mentions(judged)
    assert parsed.count() == parsed.select("line_no").count() == parsed.select("doc_tone").count() == 2
    row = parsed.where("line_no = 1").first()
    assert row["source"] == '"quoted.example' and row["doc_tone"] == 1.5 and row["confidence"] == 90
    summary = {(r["reason"]): (r["n"], r["first_line"]) for r in feeds.quarantine_summary(judged).collect()}
    assert summary["field_count"] == (2, 2) and summary["bad_number"] == (3, 4)


def test_read_feed_files_numbers_lines(spark, tmp_path):
    # Two made-up feed files; the second ends without a final newline.
    a = tmp_path / "20150301101500.mentions.CSV"
    a.write_text(_mention_line() + "\n" + "\n" + _mention_line(n=3) + "\n")
    b = tmp_path / "20150301103000.mentions.CSV"
    b.write_text(_mention_line())
    lines = feeds.read_feed_files(spark, str(tmp_path))
    got = sorted((r["file_name"], r["line_no"], len(r["line"]) > 0) for r in lines.collect())
    assert got == [("20150301101500.mentions.CSV", 1, True), ("20150301101500.mentions.CSV", 2, False),
                   ("20150301101500.mentions.CSV", 3, True), ("20150301103000.mentions.CSV", 1, True)]
    reasons = {(r["file_name"][:14], r["line_no"]): r["reason"] for r in feeds.judge_lines(lines).collect()}
    assert reasons == {("20150301101500", 1): None, ("20150301101500", 2): "blank",
                       ("20150301101500", 3): "field_count", ("20150301103000", 1): None}


def test_lookup_csv_keeps_na_code(spark, tmp_path):
    from presswatch.sources.tables import read_lookup_csv
    p = tmp_path / "countries.csv"
    # Made-up country rows; 'NA' is an ISO code, not a missing value.
    p.write_text("country;iso2;iso3;region\nNamibia;NA;NAM;Africa\nNowhere;ZZ;ZZZ;\n")
    rows = {r["iso2"]: r["region"] for r in read_lookup_csv(spark, str(p), "country_list").collect()}
    assert rows == {"NA": "Africa", "ZZ": None}
