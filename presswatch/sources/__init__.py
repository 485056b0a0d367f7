"""Readers for the feed tables and lookups, raw feed-line parsing, and sinks."""
