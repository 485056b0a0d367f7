"""presswatch: measure how the news media cover a topic, as Spark DataFrame jobs.

The library turns raw news-monitoring feeds (processed articles, coded events and
the mentions that link them) into a topic corpus, coverage and tone series by day
and country, actor rankings and co-occurrence graphs, and country-level
associations with development indicators.

Layout:
    functions/  column expressions shared by every job (feed times, theme runs, keys)
    sources/    table readers, raw feed-line parsing, sinks and keyed upserts
    operators/  DataFrame -> DataFrame building blocks, one module per subject
    plans/      the named jobs over a folder of tables, plus the batch command line
    streaming/  Structured Streaming jobs that keep results current as feeds arrive
"""

from presswatch.topic import ENVIRONMENT, Topic

__all__ = ["ENVIRONMENT", "Topic"]
