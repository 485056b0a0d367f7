"""Topic corpora: broad, leading and strict document sets, theme scores, corpus cuts.

The three corpora nest: broad (a topic pattern anywhere in the theme text) contains
leading (a pattern among the leading themes) contains strict (an exact topic key
among the leading themes).  All membership tests are row-local array and string
expressions, so the only shuffle is the de-duplication of records by id, and it
runs after the filter on the much smaller topic slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions import doc_tone, feed_day, feed_time, items, lead_themes, matches_any
from presswatch.operators.joins import locate_by_source
from presswatch.session import written_once
from presswatch.topic import Topic

STRICT_COLUMNS = (
    "record_id", "published_ts", "source", "doc_url", "themes", "persons",
    "organizations", "locations", "tone", "topic_themes", "lead_themes",
)


TONE_COLUMNS = ("record_id", "doc_url", "tone", "source")
ACTOR_COLUMNS = ("record_id", "published_ts", "doc_url", "persons", "organizations", "locations")
GRAPH_COLUMNS = ("record_id", "persons", "organizations")


def distinct_records(gkg: DataFrame) -> DataFrame:
    """One row per record_id.

    Rows sharing a record_id are copies of one record, so a plain ``distinct``
    over the projected columns is the same thing; it runs as a hash aggregate
    with map-side combine (a keyed ``dropDuplicates`` keeps string buffers and
    falls back to a sort-based aggregate).
    """
    return gkg.distinct()


def with_theme_scores(gkg: DataFrame, topic: Topic) -> DataFrame:
    """Add ``topic_themes`` (leading tokens equal to a key) and ``lead_themes`` (leading tokens)."""
    keys = list(topic.keys)
    lead = lead_themes("themes", topic.lead)
    return (
        gkg.withColumn("_lead", lead)
        .withColumn("topic_themes", F.size(F.filter("_lead", lambda t: t.isin(keys))).cast("int"))
        .withColumn("lead_themes", F.size("_lead").cast("int"))
        .drop("_lead")
    )


def is_broad(topic: Topic):
    """Whole theme text matches a topic pattern; null themes never match."""
    return F.coalesce(matches_any(F.col("themes"), topic.patterns), F.lit(False))


def is_leading(topic: Topic):
    """Some leading theme matches a topic pattern."""
    return F.coalesce(
        F.exists(lead_themes("themes", topic.lead), lambda t: matches_any(t, topic.patterns)),
        F.lit(False),
    )


def broad_filter(gkg: DataFrame, topic: Topic) -> DataFrame:
    return gkg.where(is_broad(topic))


def leading_filter(gkg: DataFrame, topic: Topic) -> DataFrame:
    return gkg.where(is_leading(topic))


def strict_corpus(gkg: DataFrame, topic: Topic, columns=STRICT_COLUMNS) -> DataFrame:
    """Records whose leading themes hold an exact topic key, with scores, time and tone.

    Only the raw columns behind ``columns`` are read and de-duplicated, so a job
    that needs a few fields never shuffles the long list columns.
    """
    derived = {"published_ts": "published_at", "tone": "tone_raw", "topic_themes": None, "lead_themes": None}
    raw = ["record_id"] + [derived.get(c, c) for c in columns if c != "record_id" and derived.get(c, c)]
    raw = list(dict.fromkeys(raw))
    scored = with_theme_scores(gkg.select(*dict.fromkeys(raw + ["themes"])), topic).where(
        F.col("topic_themes") > 0)
    one = distinct_records(scored.select(*raw, "topic_themes", "lead_themes"))
    if "published_ts" in columns:
        one = one.withColumn("published_ts", feed_time("published_at"))
    if "tone" in columns:
        one = one.withColumn("tone", doc_tone("tone_raw"))
    return one.select(*columns)


def strict_topic_urls(gkg: DataFrame, topic: Topic) -> DataFrame:
    """The distinct article URLs of the strict corpus, flagged ``is_topic``.

    Distinct URLs need no record de-duplication first, so only (themes, doc_url)
    are read and one aggregate on the URL does all the work.
    """
    keys = list(topic.keys)
    hit = F.size(F.filter(lead_themes("themes", topic.lead), lambda t: t.isin(keys))) > 0
    return strict_urls(gkg.select("doc_url", "themes").where(hit))


def strict_urls(corpus: DataFrame) -> DataFrame:
    """The distinct article URLs of a corpus, flagged ``is_topic``."""
    # Grouped by the length too, the URLs are dealt anew for a join, where Spark can then split a hot URL.
    return (
        corpus.select("doc_url", F.length("doc_url").alias("_length")).where(F.col("doc_url").isNotNull()).distinct()
        .select("doc_url", F.lit(True).alias("is_topic"))
    )


def theme_scores(gkg: DataFrame, topic: Topic) -> DataFrame:
    return strict_corpus(gkg, topic, ("record_id", "topic_themes", "lead_themes"))


def _count_equal(arr: str, value: str):
    return F.size(F.filter(arr, lambda t: t == F.lit(value)))


def theme_matrix(gkg: DataFrame, topic: Topic) -> DataFrame:
    """One count column per topic key over the whole theme list; null when absent.

    Computed per row with array filters, so unlike a pivot it needs no shuffle
    beyond the record de-duplication.
    """
    keys = list(topic.keys)
    tokens = items("themes")
    counted = gkg.select("record_id", tokens.alias("_tokens")).where(
        F.exists("_tokens", lambda t: t.isin(keys))
    )
    counted = distinct_records(counted)
    cols = [F.nullif(_count_equal("_tokens", k), F.lit(0)).cast("bigint").alias(k.lower())
            for k in keys]
    return counted.select("record_id", *cols)


def related_themes(gkg: DataFrame, topic: Topic) -> DataFrame:
    """Per theme that is no key of the topic: how many documents have it, and how much more often the topic's do.

    ``lift`` is the topic's share among the theme's documents over its share among all; null if no document is on the topic.
    """
    keys = list(topic.keys)
    hit = F.exists(lead_themes("themes", topic.lead), lambda t: t.isin(keys))
    records = distinct_records(gkg.select("record_id", "themes")).select(
        F.array_distinct(items("themes")).alias("tokens"), F.coalesce(hit, F.lit(False)).alias("hit")).where(F.size("tokens") > 0)
    # The null theme, which every document gets, counts them all.
    every = F.explode(F.array_append("tokens", F.lit(None).cast("string"))).alias("theme")
    counts = written_once(records.select(every, "hit").groupBy("theme").agg(
        F.count("*").alias("documents"), F.count_if("hit").alias("topic_documents")))
    whole = counts.where("theme is null").first()
    usual = whole["topic_documents"] / whole["documents"] if whole else 0.0
    return counts.where(F.col("theme").isNotNull() & ~F.col("theme").isin(keys)).withColumn(
        "lift", F.try_divide(F.col("topic_documents") / F.col("documents"), F.lit(usual)))


def broad_topic_docs(gkg: DataFrame, topic: Topic) -> DataFrame:
    return distinct_records(broad_filter(gkg.select("record_id", "doc_url", "themes"), topic))


def leading_topic_docs(gkg: DataFrame, topic: Topic) -> DataFrame:
    return distinct_records(leading_filter(gkg.select("record_id", "doc_url", "themes"), topic))


def corpus_funnel(gkg: DataFrame, topic: Topic) -> DataFrame:
    """Distinct records at each corpus stage, in one pass and one narrow shuffle."""
    flags = gkg.select(
        "record_id",
        is_broad(topic).alias("b"),
        is_leading(topic).alias("l"),
        (F.coalesce(F.size(F.filter(lead_themes("themes", topic.lead),
                                    lambda t: t.isin(list(topic.keys)))), F.lit(0)) > 0).alias("s"),
    )
    one = distinct_records(flags)
    return one.agg(
        F.count("*").alias("records"),
        F.count_if("b").alias("broad"),
        F.count_if("l").alias("leading"),
        F.count_if("s").alias("strict"),
    ).withColumn("strict_share", F.try_divide(F.col("strict").cast("double"), F.col("records")))


def locate_docs(gkg: DataFrame, domains: DataFrame) -> DataFrame:
    """Each distinct record with every publisher country its source maps to."""
    recs = distinct_records(gkg.select("record_id", "source"))
    return locate_by_source(recs, domains).select("record_id", "source", "fips", "country")


def located_broad_corpus(gkg: DataFrame, domains: DataFrame, topic: Topic) -> DataFrame:
    """The broad corpus, located by publisher: the documents stage of the corpus build."""
    cols = ["record_id", "published_at", "source", "doc_url", "themes", "persons",
            "organizations", "locations", "tone_raw"]
    broad = distinct_records(broad_filter(gkg.select(*cols), topic))
    return (
        locate_by_source(broad, domains)
        .withColumn("published_ts", feed_time("published_at"))
        .select("record_id", "published_ts", "source", "doc_url", "themes", "persons",
                "organizations", "locations", "tone_raw", "fips", "country")
    )


def located_broad_urls(gkg: DataFrame, domains: DataFrame, topic: Topic) -> DataFrame:
    """(doc_url, fips, country) of the broad corpus; only sources, URLs and themes are read."""
    urls = broad_filter(gkg.select("source", "doc_url", "themes"), topic).where(
        F.col("doc_url").isNotNull()).select("source", "doc_url").distinct()
    return locate_by_source(urls, domains).select("doc_url", "fips", "country")


def topic_event_ids(mentions: DataFrame, gkg: DataFrame, topic: Topic) -> DataFrame:
    """Event ids of the mentions whose article is in the broad corpus."""
    urls = broad_filter(gkg.select("doc_url", "themes"), topic).select("doc_url")
    return mentions.select("event_id", "doc_url").join(urls, "doc_url", "left_semi").select("event_id")


def topic_mentions(mentions: DataFrame, located_corpus: DataFrame) -> DataFrame:
    """Distinct mentions whose article is in the corpus, once per publisher (fips, country)."""
    triples = located_corpus.select("doc_url", "fips", "country").where(
        F.col("doc_url").isNotNull()).distinct()
    m = mentions.distinct()
    return m.join(triples, "doc_url", "inner").select(
        "event_id",
        feed_time("event_time").alias("event_ts"),
        feed_time("mention_time").alias("mention_ts"),
        "source", "doc_url", "sentence_id", "doc_tone", "fips", "country",
    )


def topic_events(events: DataFrame, topic_mention_rows: DataFrame) -> DataFrame:
    """Events with at least one topic mention, once each (a semi join: no fan-out)."""
    cols = ["event_id", "event_day", "actor1_name", "actor1_type1", "actor2_name",
            "actor2_type1", "actor1_geo_country", "actor2_geo_country", "event_code", "avg_tone"]
    ev = events.select(*cols).distinct()
    ids = topic_mention_rows.select("event_id")
    return ev.join(ids, "event_id", "left_semi").withColumn("event_day", feed_day("event_day")).select(*cols)


def publisher_topic_share(gkg: DataFrame, domains: DataFrame, topic: Topic) -> DataFrame:
    """Per publisher host: distinct articles, strict-topic articles, their share, and its country.

    Counts are aggregated per host before the domain join, so the busiest host
    is folded map-side; a host listed under two countries appears once per country.
    """
    keys = list(topic.keys)
    hit = F.coalesce(F.size(F.filter(lead_themes("themes", topic.lead), lambda t: t.isin(keys))) > 0, F.lit(False))
    recs = distinct_records(gkg.select("record_id", "source", hit.alias("is_topic")))
    per = recs.groupBy("source").agg(F.count("*").alias("documents"),
                                    F.count_if("is_topic").alias("topic_documents"))
    located = locate_by_source(per, domains)
    return located.select("source", "fips", "country", "documents", "topic_documents",
                          F.try_divide(F.col("topic_documents").cast("double"),
                                       F.col("documents").cast("double")).alias("share"))
