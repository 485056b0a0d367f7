"""Actors: who and where the topic corpus names, overall, per day and per peak day.

All three actor kinds are unnested in one pass as (kind, actor) pairs and
counted in one aggregation, so the corpus is scanned once rather than per kind.
Long rankings are cut in two steps, within shares of a kind's names and then within the
kind, so that no task sorts all names of a kind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presswatch.functions import city_name, items, location_name, location_type

KIND_COLUMNS = {"person": "persons", "organization": "organizations", "location": "locations"}


def _kind_pairs(kinds) -> Column:
    parts = [_pairs_for(k) for k in kinds]
    return F.explode(F.concat(*parts)) if len(parts) > 1 else F.explode(parts[0])


def _pairs_for(kind: str) -> Column:
    arr = F.coalesce(items(KIND_COLUMNS[kind]), F.array().cast("array<string>"))
    return F.transform(arr, lambda a: F.struct(F.lit(kind).alias("kind"), a.alias("actor")))


def actor_mentions(corpus: DataFrame, kinds=("person", "organization", "location"),
                   with_day: bool = False) -> DataFrame:
    """One row per named actor occurrence: (kind, actor[, day]); repeats in a record stay."""
    cols = [_kind_pairs(kinds).alias("p")]
    if with_day:
        cols.insert(0, F.to_date("published_ts").alias("day"))
    exploded = corpus.select(*cols)
    out = ["p.kind", "p.actor"] + (["day"] if with_day else [])
    rows = exploded.select(*out)
    return rows.where(F.col("day").isNotNull()) if with_day else rows


def actor_counts(corpus: DataFrame, kinds=("person", "organization", "location")) -> DataFrame:
    return actor_mentions(corpus, kinds).groupBy("kind", "actor").agg(F.count("*").alias("n"))


def daily_actor_counts(corpus: DataFrame, kinds=("person", "organization", "location")) -> DataFrame:
    return (actor_mentions(corpus, kinds, with_day=True).groupBy("kind", "day", "actor")
            .agg(F.count("*").alias("n")).select("kind", "day", "actor", "n"))


def top_per_group(counts: DataFrame, group: list[str], k: int, name_col: str = "actor") -> DataFrame:
    """The first k rows per group by n descending then name ascending, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(F.desc("n"), F.asc(name_col))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_actors(counts: DataFrame, k: int = 10000, shares: int = 64) -> DataFrame:
    """The first k actors of each kind; each of ``shares`` parts of a kind gives at most k to the final ranking."""
    part = F.pmod(F.xxhash64("actor"), F.lit(shares))
    counts = top_per_group(counts.withColumn("part", part), ["kind", "part"], k).drop("part", "rank")
    return top_per_group(counts, ["kind"], k).select("kind", "rank", "actor", "n")


def daily_top_actors(daily_counts: DataFrame, max_rank: int = 99) -> DataFrame:
    """Per (kind, day): actors whose rank (1 + number with strictly more) is <= max_rank; ties stay."""
    w = Window.partitionBy("kind", "day").orderBy(F.desc("n"))
    return (daily_counts.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= max_rank).select("kind", "day", "actor", "n", "rank"))


def _locations(corpus: DataFrame, with_day: bool) -> DataFrame:
    cols = [F.explode(items("locations")).alias("rec")]
    if with_day:
        cols.insert(0, F.to_date("published_ts").alias("day"))
    else:
        cols.insert(0, F.lit(None).cast("date").alias("day"))
    rows = corpus.select(*cols)
    return rows.where(F.col("day").isNotNull()) if with_day else rows


def country_name_counts(corpus: DataFrame, by_day: bool = False) -> DataFrame:
    """Country-type location records (type '1') counted by name."""
    locs = _locations(corpus, by_day)
    return (locs.where(location_type(F.col("rec")) == "1")
            .groupBy(location_name(F.col("rec")).alias("name"), "day").agg(F.count("*").alias("n")))


def city_counts(corpus: DataFrame, by_day: bool = False) -> DataFrame:
    """City-type location records (type '3' or '4') counted by city name; namesakes merge."""
    locs = _locations(corpus, by_day)
    return (locs.where(location_type(F.col("rec")).isin("3", "4"))
            .groupBy(city_name(F.col("rec")).alias("city"), "day").agg(F.count("*").alias("n")))


def digest_counts(corpus: DataFrame, by_day: bool = False) -> DataFrame:
    """(kind, actor, day, n) for persons, organizations, countries and cities."""
    if by_day:
        people = daily_actor_counts(corpus, ("person", "organization"))
    else:
        people = actor_counts(corpus, ("person", "organization")).withColumn("day", F.lit(None).cast("date"))
    countries = country_name_counts(corpus, by_day).select(
        F.lit("country").alias("kind"), F.col("name").alias("actor"), "day", "n")
    cities = city_counts(corpus, by_day).select(
        F.lit("city").alias("kind"), F.col("city").alias("actor"), "day", "n")
    return people.select("kind", "actor", "day", "n").unionByName(countries).unionByName(cities)


def actor_digest(corpus: DataFrame, k: int = 20, day=None) -> DataFrame:
    """Top k persons, organizations, countries and cities, overall or on one day."""
    if day is None:
        counts = digest_counts(corpus, by_day=False)
    else:
        counts = digest_counts(corpus.where(F.to_date("published_ts") == F.lit(day).cast("date")), by_day=True)
    return top_per_group(counts, ["kind"], k).select("kind", "rank", "actor", "n")


def peak_day_actors(corpus: DataFrame, peak_days: DataFrame, k: int = 20) -> DataFrame:
    """The per-day digest on each peak day: one row per (day, kind, rank) with the day's label.

    Peak days are at most one row per calendar day, so they are broadcast and
    the corpus is cut to them before counting.
    """
    days = F.broadcast(peak_days.select("day", "label"))
    on_peaks = corpus.withColumn("_d", F.to_date("published_ts")).join(
        days.select(F.col("day").alias("_d")), "_d", "left_semi").drop("_d")
    counts = digest_counts(on_peaks, by_day=True)
    top = top_per_group(counts, ["day", "kind"], k)
    return top.join(days, "day", "inner").select("day", "label", "kind", "rank", "actor", "n")


def event_role(type1: Column) -> Column:
    return (F.when(type1.isNull(), F.lit("none")).when(type1 == "ELI", F.lit("elite"))
            .when(type1 == "BUS", F.lit("business")).otherwise(F.lit("other")))


def event_actor_counts(events: DataFrame) -> DataFrame:
    """Appearances of named event actors as first or second actor, by role group."""
    ev = events.select("event_id", "actor1_name", "actor1_type1", "actor2_name", "actor2_type1").distinct()
    pairs = F.array(
        F.struct(F.col("actor1_name").alias("actor"), F.col("actor1_type1").alias("t")),
        F.struct(F.col("actor2_name").alias("actor"), F.col("actor2_type1").alias("t")),
    )
    rows = ev.select(F.explode(pairs).alias("p")).where(F.col("p.actor").isNotNull())
    return rows.groupBy(F.col("p.actor").alias("actor"), event_role(F.col("p.t")).alias("role")).agg(
        F.count("*").alias("n"))


def top_event_actors(events: DataFrame, k: int = 20) -> DataFrame:
    """The k actors with most appearances in distinct events, per role and over all roles together."""
    sides = F.explode(F.array(*[F.struct(F.col(f"{side}_name").alias("actor"), event_role(F.col(f"{side}_type1")).alias("role"))
                                for side in ("actor1", "actor2")])).alias("side")
    roles = F.explode(F.when(F.col("side.role") == "other", F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), "side.role")))
    counts = (events.select(sides).where(F.col("side.actor").isNotNull()).select("side.actor", roles.alias("role"))
              .groupBy("role", "actor").agg(F.count("*").alias("n")))
    return top_per_group(counts, ["role"], k).select("role", "rank", "actor", "n")


def watchlist_filter(corpus: DataFrame, names: list[str]) -> DataFrame:
    """Records whose persons or organizations text contains any watchlist name as a substring.

    The watchlist is a bounded top-k list, so it becomes literal predicates that
    run row-locally inside generated code.
    """
    if not names:
        return corpus.limit(0)
    cond = reduce(lambda a, b: a | b, [
        F.coalesce(F.col("persons").contains(n), F.lit(False))
        | F.coalesce(F.col("organizations").contains(n), F.lit(False))
        for n in names
    ])
    return corpus.where(cond)
