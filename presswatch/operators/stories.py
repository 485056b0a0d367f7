"""Events joined into stories, and who reports them first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswatch.functions import feed_day, feed_time
from presswatch.operators.components import connected
from presswatch.operators.coverage import distinct_mentions, flag_topic
from presswatch.session import written_once


def story_links(events: DataFrame, gap: int) -> DataFrame:
    """Pairs (a, b) of events that join all events of one place and actor at most ``gap`` days apart.

    Events of one place, actor and day hang on the first of them, and days on the day before that has any.  This
    links the same events as all pairs would, however many events a day has.
    """
    group = ["place", "actor", "day"]
    named = (events.where("place <> '' and day is not null")
             .select("event_id", "place", "day", F.explode(F.array("actor1_name", "actor2_name")).alias("actor"))
             .where("actor <> ''").distinct())
    firsts = named.groupBy(*group).agg(F.min("event_id").alias("first"))
    before = Window.partitionBy("place", "actor").orderBy("day")
    chained = (firsts.select("first", "day", F.lag("first").over(before).alias("previous"), F.lag("day").over(before).alias("earlier"))
               .where(F.datediff("day", "earlier") <= gap))
    return named.join(firsts, group).select(F.col("event_id").alias("a"), F.col("first").alias("b")).union(
        chained.select("first", "previous"))


def news_stories(mentions: DataFrame, events: DataFrame, topic_urls: DataFrame, gap: int = 7) -> DataFrame:
    """The topic's events joined into stories: one place, a shared actor, and at most ``gap`` days from one to the next.

    An event without place, day or actors is a story of its own.
    """
    on_topic = flag_topic(distinct_mentions(mentions).select("event_id", "source", "doc_url"), topic_urls).where("is_topic")
    reports = on_topic.groupBy("event_id", "source").agg(F.count("*").alias("n"))
    told = events.select("event_id", feed_day("event_day").alias("day"), F.col("action_geo_fullname").alias("place"),
                         "actor1_name", "actor2_name").distinct().join(reports, "event_id", "left_semi")
    told = written_once(told)
    stories = connected(story_links(told, gap)).select(F.col("id").alias("event_id"), F.col("component_id").alias("story"))
    placed = told.join(stories, "event_id", "left").select(
        F.coalesce("story", "event_id").alias("story"), "event_id", "place", "day")
    per_source = placed.select("story", "event_id").join(reports, "event_id")
    sources = (per_source.groupBy("story", "source").agg(F.sum("n").alias("n"))
               .groupBy("story").agg(F.sum("n").alias("topic_mentions"), F.count("source").alias("sources")))
    per_event = reports.groupBy("event_id").agg(F.sum("n").alias("n"))
    found = placed.join(per_event, "event_id").groupBy("story").agg(
        F.min("place").alias("place"), F.count("*").alias("events"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.max(F.struct("n", (-F.col("event_id")).alias("smallest"))).alias("main"))
    return found.join(sources, "story").select(
        "story", "place", "events", "first_day", "last_day", "topic_mentions", "sources", (-F.col("main.smallest")).alias("main_event"))


def first_reporters(mentions: DataFrame, topic_urls: DataFrame, domains: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per publisher country: the topic's events it reports, those it reports first or alone, and its median delay in hours.

    Countries that report an event at the same first moment are all first.
    """
    publishers = domains.join(crosswalk, "fips").select(F.col("domain").alias("source"), "iso2").distinct()
    on_topic = flag_topic(mentions.select("event_id", "source", "doc_url", feed_time("mention_time").alias("at")), topic_urls)
    reports = (on_topic.where("is_topic and at is not null").groupBy("event_id", "source").agg(F.min("at").alias("at"))
               .join(publishers, "source").groupBy("event_id", "iso2").agg(F.min("at").alias("at")))
    event = Window.partitionBy("event_id")  # a row per country
    delays = reports.select("iso2", F.count("*").over(event).alias("countries"),
                            (F.unix_timestamp("at") - F.unix_timestamp(F.min("at").over(event))).alias("delay"))
    return delays.groupBy("iso2").agg(
        F.count("*").alias("events"), F.count_if(F.col("delay") == 0).alias("first_events"),
        F.count_if(F.col("countries") == 1).alias("sole_events"),
        F.median(F.when(F.col("delay") > 0, F.col("delay") / 3600)).alias("median_delay_hours"))
