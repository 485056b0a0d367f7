"""Find any number of names within texts, as a plain substring search would.

Comparing every name with every text grows with the product of both.  Here each name is looked up by
its rarest sequence of three characters, so it meets only texts that hold this sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.functions import items
from presswatch.operators.coverage import distinct_mentions
from presswatch.session import written_once

GRAM = 3


def _grams(text: str, length: Column) -> Column:
    """The distinct character sequences of a length; none if the text is shorter."""
    starts = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1))
    return F.array_distinct(F.transform(starts, lambda start: F.substring(F.col(text), start, length)))


def find_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(text, name) for every distinct ``name`` that a distinct ``text`` contains; empty names are found nowhere.

    A text is looked at in whole only by names that hold its separator ';', else part by part.  Returns the
    part as ``text`` where it was one.
    """
    sought = (names.where("name <> ''").select("name", F.contains("name", F.lit(";")).alias("whole"),
                                               F.least(F.length("name"), F.lit(GRAM)).alias("size")).distinct())
    kinds = F.broadcast(sought.select("whole", "size").distinct())  # two times GRAM rows at most
    grams = written_once(texts.join(kinds, "whole").select("text", "whole", F.explode(_grams("text", F.col("size"))).alias("gram")))
    counts = grams.groupBy("whole", "gram").agg(F.count("*").alias("n"))
    rarest = (sought.select("name", "whole", F.explode(_grams("name", F.col("size"))).alias("gram"))
              .join(counts, ["whole", "gram"], "left").groupBy("name", "whole")
              .agg(F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), "gram")).alias("gram")))
    return grams.join(rarest, ["whole", "gram"]).where(F.contains("text", "name")).select("text", "name")


def event_actors_in_articles(events: DataFrame, mentions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per actor name of the events: its events, the documents that name it, and those that also report one of its events.

    ``corpus`` needs record_id, doc_url, persons and organizations, a row per record.  Names are compared in lower case
    and also found within longer ones.
    """
    named = (events.select("event_id", F.explode(F.array("actor1_name", "actor2_name")).alias("name"))
             .select("event_id", F.lower("name").alias("name")).where("name <> ''").distinct())
    lists = corpus.select("record_id", "doc_url", F.explode(F.array("persons", "organizations")).alias("listed")).select(
        "record_id", "doc_url", F.lower("listed").alias("listed")).where("listed <> ''")
    part = F.struct(F.lit(False).alias("whole"), F.col("part").alias("text"))
    parts = lists.select("record_id", "doc_url", F.explode(items("listed")).alias("part")).select("record_id", "doc_url", part.alias("t"))
    wholes = lists.select("record_id", "doc_url", F.struct(F.lit(True).alias("whole"), F.col("listed").alias("text")).alias("t"))
    told = parts.union(wholes).select("record_id", "doc_url", "t.*").distinct()
    found = find_names(told.select("text", "whole").distinct(), named.select("name"))
    naming = told.select("record_id", "doc_url", "text").join(found, "text").select("record_id", "doc_url", "name").distinct()
    reported = (distinct_mentions(mentions.select("event_id", "doc_url"))
                .join(corpus.select("doc_url").distinct(), "doc_url", "left_semi")
                .join(named, "event_id").select("name", "doc_url", F.lit(True).alias("reports")).distinct())
    documents = naming.join(reported, ["name", "doc_url"], "left").groupBy("name").agg(
        F.count("*").alias("documents"), F.count("reports").alias("confirmed"))
    return named.groupBy("name").agg(F.count("*").alias("events")).join(documents, "name", "left").select(
        F.col("name").alias("actor"), "events", F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
        F.coalesce("confirmed", F.lit(0)).cast("long").alias("confirmed"))
