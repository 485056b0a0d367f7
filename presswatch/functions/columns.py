"""Scalar column expressions over the feeds' text encodings.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation, and every parse is a ``try_`` form: dirty feed values become
null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_time(c: str | Column) -> Column:
    """A ``yyyyMMddHHmmss`` feed time as a UTC timestamp; null unless 14 valid digits."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{14}$"), F.try_to_timestamp(c, F.lit("yyyyMMddHHmmss")))


def feed_day(c: str | Column) -> Column:
    """A ``yyyyMMdd`` feed day as a date; null unless 8 digits of a real date."""
    c = _col(c)
    return F.to_date(F.when(c.rlike("^[0-9]{8}$"), F.try_to_timestamp(c, F.lit("yyyyMMdd"))))


def items(c: str | Column, sep: str = ";") -> Column:
    """Split a separated list into an array, dropping empty tokens; null stays null."""
    return F.array_remove(F.split(_col(c), sep), "")


def lead_themes(c: str | Column, lead: int = 5) -> Column:
    """The leading run of up to ``lead`` ``;``-terminated tokens made only of A-Z and ``_``.

    The run stops at the first other token (one holding a digit, lower case, or
    an empty token) and an unterminated last token does not count.
    """
    run = F.regexp_extract(_col(c), "^((?:[A-Z_]+;){1,%d})" % lead, 1)
    return F.array_remove(F.split(run, ";"), "")


def matches_any(c: Column, patterns: tuple[str, ...] | list[str]) -> Column:
    """True when ``c`` matches ``LIKE '%p%'`` for some pattern (``_`` is a wildcard)."""
    return reduce(lambda a, b: a | b, [c.like(f"%{p}%") for p in patterns])


def doc_tone(c: str | Column) -> Column:
    """The first comma field of a tone list as a double; null if absent or unparsable."""
    first = F.trim(F.substring_index(_col(c), ",", 1))
    return F.when(first.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), first.try_cast("double"))


def location_type(record: Column) -> Column:
    """``#``-field 0 of a location record (1 country, 2/5 state, 3/4 city)."""
    return F.get(F.split(record, "#"), 0)


def location_name(record: Column) -> Column:
    """``#``-field 1 of a location record: its full name."""
    return F.get(F.split(record, "#"), 1)


def city_name(record: Column) -> Column:
    """A city's name: the full name up to its first comma, so namesakes merge."""
    return F.substring_index(location_name(record), ",", 1)


def actor_key(c: str | Column) -> Column:
    """Graph key of an actor name: lower case, spaces and hyphens turned into ``_``."""
    return F.lower(F.translate(_col(c), " -", "__"))


def actor_label(c: str | Column) -> Column:
    """Display label of an actor key: ``_`` back to spaces, each word capitalised."""
    return F.initcap(F.translate(_col(c), "_", " "))


def share(topic: str | Column, total: str | Column) -> Column:
    """topic / total as a double, null when the total is zero or null."""
    return F.try_divide(_col(topic).cast("double"), _col(total).cast("double"))
