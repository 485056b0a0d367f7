"""What the jobs start from: the feeds cut to a topic, or a corpus or mentions that were stored before."""

from __future__ import annotations

from pyspark.sql import DataFrame

from presswatch.operators import corpus as ops
from presswatch.operators import coverage, mention_store, tone
from presswatch.sources.tables import Tables
from presswatch.topic import AnyCorpus, StoredCorpus, StoredMentions


def strict_corpus(t: Tables, topic: AnyCorpus, columns=ops.STRICT_COLUMNS) -> DataFrame:
    """The given columns of the strict corpus; a stored one is read instead of the documents."""
    if isinstance(topic, StoredMentions):
        topic = topic.corpus
    if isinstance(topic, StoredCorpus):
        return t.spark.read.parquet(topic.path).select(*columns)
    return ops.strict_corpus(t.gkg, topic, columns)


def topic_urls(t: Tables, topic: AnyCorpus) -> DataFrame:
    """The distinct article URLs of the strict corpus, flagged ``is_topic``."""
    if isinstance(topic, StoredMentions):
        topic = topic.corpus
    if isinstance(topic, StoredCorpus):
        return ops.strict_urls(strict_corpus(t, topic, ("doc_url",)))
    return ops.strict_topic_urls(t.gkg, topic)


def actor_coverage(t: Tables, topic: AnyCorpus) -> DataFrame:
    """All and topic mentions per actor country and day."""
    if isinstance(topic, StoredMentions):
        return mention_store.coverage_by_actor_country(mention_store.read_store(t.spark, topic.path))
    return coverage.coverage_by_actor_country(t.mentions, t.events, topic_urls(t, topic))


def publisher_coverage(t: Tables, topic: AnyCorpus) -> DataFrame:
    """All and topic mentions per publisher country and day."""
    if isinstance(topic, StoredMentions):
        return mention_store.coverage_by_publisher_country(mention_store.read_store(t.spark, topic.path), t.domains)
    return coverage.coverage_by_publisher_country(t.mentions, t.domains, topic_urls(t, topic))


def summed_tone(t: Tables, topic: AnyCorpus) -> DataFrame:
    """The summed tone of every mention's article, enough for means."""
    if isinstance(topic, StoredMentions):
        return mention_store.summed_tone(mention_store.read_store(t.spark, topic.path))
    return tone.summed_tone(t.mentions, strict_corpus(t, topic, ops.TONE_COLUMNS))


def actor_tone(t: Tables, topic: AnyCorpus) -> DataFrame:
    """Mean tone per actor country and day."""
    if isinstance(topic, StoredMentions):
        return mention_store.tone_by_actor_country(mention_store.read_store(t.spark, topic.path))
    return tone.tone_by_actor_country(summed_tone(t, topic), t.events)
