"""Parse raw tab-separated feed lines into typed tables, quarantining malformed lines.

A feed file is headerless and positional: 27 fields for documents (``.gkg.csv``),
61 for events (``.export.CSV``) and 16 for mentions (``.mentions.CSV``).  Lines
are read as text and judged explicitly (field count, numeric fields), so which
lines are kept never depends on which columns a job reads, and quotes are
ordinary characters.  Every rejected line keeps its file, line number and the
first reason that applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.functions import feed_day, feed_time
from presswatch.sources import sinks

# Feed kinds: file-name suffix and field count.
FEEDS = {
    "gkg": (".gkg.csv", 27),
    "export": (".export.CSV", 61),
    "mentions": (".mentions.CSV", 16),
}
# Positions that must hold a base-10 integer or a decimal number when non-empty.
INTEGER_FIELDS = {
    "gkg": (),
    "export": (0, 25, 29, 31, 32, 33, 35, 43, 51, 59),
    "mentions": (0, 3, 6, 7, 8, 9, 10, 11, 12),
}
DECIMAL_FIELDS = {
    "gkg": (),
    "export": (4, 30, 34, 40, 41, 48, 49, 56, 57),
    "mentions": (13,),
}
INTEGER_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

JUDGED_COLUMNS = ("file_name", "line_no", "line", "kind", "fields", "reason")
# Integer fields that the parsed tables keep, which must fit 64 bits.
KEPT_INTEGERS = {"gkg": (), "export": (0, 31, 59), "mentions": (0, 11)}


def feed_kind(file_name: Column) -> Column:
    out = F.lit(None).cast("string")
    for kind, (suffix, _) in reversed(list(FEEDS.items())):
        out = F.when(file_name.endswith(suffix), F.lit(kind)).otherwise(out)
    return out


def _field(fields: Column, pos: int) -> Column:
    return F.get(fields, pos)


def _numbers_ok(fields: Column, kind: str) -> Column:
    checks = [F.lit(True)]
    for p in INTEGER_FIELDS[kind]:
        v = _field(fields, p)
        fits = v.try_cast("bigint").isNotNull() if p in KEPT_INTEGERS[kind] else F.lit(True)
        checks.append((v == "") | (v.rlike(INTEGER_RE) & fits))
    for p in DECIMAL_FIELDS[kind]:
        v = _field(fields, p)
        checks.append((v == "") | (v.rlike(DECIMAL_RE) & v.try_cast("double").isNotNull()))
    return reduce(lambda a, b: a & b, checks)


def judge_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, kind, fields, reason): reason is null for a kept line.

    One trailing carriage return is removed; then 'blank', 'field_count' and
    'bad_number' apply in that order, and files of another suffix get 'unknown_feed'.
    """
    clean = F.regexp_replace(F.col("line"), r"\r\z", "")
    kind = feed_kind(F.col("file_name"))
    fields = F.split(clean, "\t", -1)
    expected = F.lit(None).cast("int")
    numbers = F.lit(True)
    for k, (_, n) in FEEDS.items():
        expected = F.when(kind == k, F.lit(n)).otherwise(expected)
        numbers = F.when(kind == k, _numbers_ok(F.col("fields"), k)).otherwise(numbers)
    staged = lines.select("file_name", "line_no", "line", kind.alias("kind"), clean.alias("clean"),
                          fields.alias("fields"), expected.alias("expected"))
    reason = (F.when(F.col("kind").isNull(), F.lit("unknown_feed"))
              .when(F.col("clean") == "", F.lit("blank"))
              .when(F.size("fields") != F.col("expected"), F.lit("field_count"))
              .when(~numbers, F.lit("bad_number")))
    return staged.select("file_name", "line_no", "line", "kind", "fields", reason.alias("reason"))


def _text(pos: int) -> Column:
    return F.nullif(_field(F.col("fields"), pos), F.lit(""))


def parse_gkg(judged: DataFrame) -> DataFrame:
    kept = judged.where((F.col("kind") == "gkg") & F.col("reason").isNull())
    return kept.select(
        "file_name", "line_no", _text(0).alias("record_id"), _text(1).alias("published_at"),
        feed_time(_text(1)).alias("published_ts"), _text(3).alias("source"), _text(4).alias("doc_url"),
        _text(5).alias("counts"), _text(7).alias("themes"), _text(9).alias("locations"),
        _text(11).alias("persons"), _text(13).alias("organizations"), _text(15).alias("tone_raw"))


def parse_events(judged: DataFrame) -> DataFrame:
    kept = judged.where((F.col("kind") == "export") & F.col("reason").isNull())
    return kept.select(
        "file_name", "line_no", _text(0).cast("bigint").alias("event_id"), feed_day(_text(1)).alias("event_day"),
        _text(6).alias("actor1_name"), _text(12).alias("actor1_type1"), _text(16).alias("actor2_name"),
        _text(22).alias("actor2_type1"), _text(26).alias("event_code"), _text(30).cast("double").alias("goldstein"),
        _text(31).cast("bigint").alias("num_mentions"), _text(34).cast("double").alias("avg_tone"),
        _text(37).alias("actor1_geo_country"), _text(45).alias("actor2_geo_country"),
        _text(53).alias("action_geo_country"), _text(59).cast("bigint").alias("date_added"))


def parse_mentions(judged: DataFrame) -> DataFrame:
    kept = judged.where((F.col("kind") == "mentions") & F.col("reason").isNull())
    return kept.select(
        "file_name", "line_no", _text(0).cast("bigint").alias("event_id"), feed_time(_text(1)).alias("event_ts"),
        feed_time(_text(2)).alias("mention_ts"), _text(4).alias("source"), _text(5).alias("doc_url"),
        _text(11).cast("bigint").alias("confidence"), _text(13).cast("double").alias("doc_tone"))


PARSERS = {"gkg": parse_gkg, "export": parse_events, "mentions": parse_mentions}


# Field positions of the stored tables' columns.
STORED_FIELDS = {
    "gkg": ("gkg_records", {
        "record_id": 0, "published_at": 1, "source_collection": 2, "source": 3, "doc_url": 4, "counts": 5, "themes": 7,
        "locations": 9, "persons": 11, "organizations": 13, "tone_raw": 15, "gcam": 17, "translation_info": 25}),
    "export": ("event_records", {
        "event_id": 0, "event_day": 1,
        "actor1_code": 5, "actor1_name": 6, "actor1_country_code": 7, "actor1_type1": 12, "actor1_type2": 13,
        "actor1_type3": 14, "actor2_code": 15, "actor2_name": 16, "actor2_country_code": 17, "actor2_type1": 22,
        "actor2_type2": 23, "actor2_type3": 24, "event_code": 26, "goldstein": 30, "num_mentions": 31, "num_sources": 32,
        "num_articles": 33, "avg_tone": 34, "actor1_geo_type": 35, "actor1_geo_fullname": 36, "actor1_geo_country": 37,
        "actor2_geo_type": 43, "actor2_geo_fullname": 44, "actor2_geo_country": 45, "action_geo_type": 51,
        "action_geo_fullname": 52, "action_geo_country": 53, "date_added": 59, "source_url": 60}),
    "mentions": ("mention_records", {
        "event_id": 0, "event_time": 1, "mention_time": 2, "mention_type": 3, "source": 4, "doc_url": 5, "sentence_id": 6,
        "confidence": 11, "doc_len": 12, "doc_tone": 13}),
}


def stored_columns(kind: str) -> list[Column]:
    """The columns of a kind's stored table, read from the fields of its lines."""
    types = {**dict.fromkeys(INTEGER_FIELDS[kind], "bigint"), **dict.fromkeys(DECIMAL_FIELDS[kind], "double")}
    return [_text(pos).try_cast(types.get(pos, "string")).alias(name) for name, pos in STORED_FIELDS[kind][1].items()]


def kept_lines(judged: DataFrame, kind: str) -> DataFrame:
    return judged.where((F.col("kind") == kind) & F.col("reason").isNull())


def write_tables(judged: DataFrame, out_dir: str) -> str:
    """Write the kept lines as tables that the jobs read, and the rejected ones; return the folder of tables."""
    for kind, (table, _) in STORED_FIELDS.items():
        kept_lines(judged, kind).select(*stored_columns(kind)).write.parquet(f"{out_dir}/tables/{table}.parquet")
    quarantine(judged).write.parquet(f"{out_dir}/quarantine")
    return f"{out_dir}/tables"


def merge_feed_days(judged: DataFrame, target: str) -> DataFrame:
    """Merge delivered lines into the tables in folder ``target``; report what each day brought.

    A document or event is known by its id, a mention or a line without an id by its whole text.  The tables keep
    each in its latest delivered version.  Returns a row per day and feed of ``judged``: ``kept`` lines, keys
    ``added`` that day and keys ``stored`` up to then.  Files without a valid time in their name are left out.
    """
    day = F.to_date(feed_time(F.substring("file_name", 1, 14)))
    reports = []
    for kind, (table, _) in STORED_FIELDS.items():
        lines = kept_lines(judged, kind).withColumn("day", day).where(F.col("day").isNotNull())
        text = F.sha2(F.regexp_replace("line", r"\r\z", ""), 256)
        key = text if kind == "mentions" else F.coalesce(stored_columns(kind)[0].cast("string"), text)
        sinks.merge_newest(lines.select(key.alias("key"), "file_name", "line_no", "day", *stored_columns(kind)),
                           f"{target}/{table}.parquet", "key", ["file_name", "line_no"], "day")
        stored = judged.sparkSession.read.schema("first_day date").parquet(f"{target}/{table}.parquet")
        kept = lines.groupBy("day").agg(F.count("*").alias("kept"))
        added = stored.groupBy(F.col("first_day").alias("day")).agg(F.count("*").alias("added"))
        so_far = F.coalesce(F.sum("added").over(Window.orderBy("day")), F.lit(0))  # a row per calendar day
        reports.append(kept.join(added, "day", "full").withColumn("stored", so_far).where("kept is not null").select(
            "day", F.lit(kind).alias("feed"), "kept", F.coalesce("added", F.lit(0)).cast("long").alias("added"), "stored"))
    return reduce(DataFrame.unionByName, reports)


def quarantine(judged: DataFrame, kind: str | None = None) -> DataFrame:
    """Rejected lines as they came, with their reason (optionally of one kind)."""
    bad = judged.where(F.col("reason").isNotNull())
    if kind is not None:
        bad = bad.where(F.col("kind") == kind)
    return bad.select("file_name", "line_no", "kind", "reason", "line")


def quarantine_summary(judged: DataFrame) -> DataFrame:
    """Rejected lines per (file, reason): the kind, the count and the first line number."""
    return quarantine(judged).groupBy("file_name", "reason").agg(
        F.first("kind", ignorenulls=True).alias("feed"), F.count("*").alias("n"),
        F.min("line_no").alias("first_line")).select("file_name", "feed", "reason", "n", "first_line")


def file_summary(judged: DataFrame) -> DataFrame:
    """Per file: its kind, all lines, kept and rejected lines."""
    return judged.groupBy("file_name").agg(
        F.first("kind", ignorenulls=True).alias("feed"), F.count("*").alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def read_feed_files(spark, paths) -> DataFrame:
    """Raw feed files as (file_name, line_no, line) rows, the input of ``judge_lines``.

    Each file is read whole (one 15-minute feed file per row, bounded by the
    feed's slot size), so line numbers are exact; a final newline does not
    make an extra blank line.
    """
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.regexp_replace("value", r"\n\z", "").alias("text"))
    lines = raw.select("file_name", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
