"""Column expressions shared by the jobs (all built-in Spark functions, no UDFs)."""

from presswatch.functions.columns import (
    actor_key,
    actor_label,
    city_name,
    doc_tone,
    feed_day,
    feed_time,
    items,
    lead_themes,
    location_name,
    location_type,
    matches_any,
    share,
)

__all__ = [
    "actor_key",
    "actor_label",
    "city_name",
    "doc_tone",
    "feed_day",
    "feed_time",
    "items",
    "lead_themes",
    "location_name",
    "location_type",
    "matches_any",
    "share",
]
