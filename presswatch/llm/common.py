"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.session import scratch_path, work_root

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def pieces(text: str, end: re.Pattern, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, each but the last ending where ``end`` matches.

    Work on a piece at a time keeps the memory for a very long text small.
    """
    start = 0
    while start < len(text):
        found = end.search(text, start + size)
        stop = found.end() if found else len(text)
        yield text[start:stop]
        start = stop


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps read it back."""
    work_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a table in the shared work folder and read back.

    Spark then knows its true size, and joins a small table without shuffling the other side.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def only_with(docs: DataFrame, ids: DataFrame, bits: int = 1 << 24) -> DataFrame:
    """``docs`` without most rows whose doc_id is not in ``ids``, by a bitmap of fixed size.

    This keeps texts that a join would drop from being shuffled for it.  The
    bitmap has at most ``bits`` / 64 rows, whatever the data.
    """
    def word(slot: Column) -> Column:
        return F.shiftright(slot, 6)

    def bit(slot: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    bitmap = ids.groupBy(word(slot).alias("bitmap_word")).agg(F.bit_or(bit(slot)).alias("bitmap_bits"))
    return (docs.join(F.broadcast(bitmap), word(slot) == F.col("bitmap_word"))
            .where(F.col("bitmap_bits").bitwiseAND(bit(slot)) != 0).select(docs.columns))


def in_blocks(members: DataFrame, spread: str, size: int) -> DataFrame:
    """Deal the members of each key into pairs of blocks, so that any two of them meet in one.

    ``members`` has a column ``members_in_key``, about the number of rows of its key.
    A key with up to ``size`` rows stays whole (block pair 0, 0).  A larger one is
    cut into blocks of about ``size`` rows by the hash of column ``spread``, and
    each row goes to the pairs that hold its block.  Adds ``own``, ``left`` and
    ``right``; group by key, left and right.
    """
    blocks = F.ceil(F.col("members_in_key") / size).cast("int")
    own = F.pmod(F.hash(spread), blocks)
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (members.withColumn("own", own).withColumn("other", other)
            .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
            .drop("other"))


def connected(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node of the undirected ``edges`` (a, b).

    Large-star and small-star steps alternate until every node hangs directly on
    the smallest id of its component.  Returns (id, component_id) for the nodes that have an
    edge to another node.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("low")), "a")

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    before, now = None, mark(down)
    while now != before:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = smallest(large).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        down = stored(small.where("a <> b").distinct())
        before, now = now, mark(down)
    return down.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches dealt anew so that no group of equal ``key`` is split; memory holds one group and one batch."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[key].iloc[-1]
        if kept and (kept[-1][key].iloc[-1] == last).all():
            kept.append(batch)  # still the same group
            continue
        last_group = int((batch[key].to_numpy() == last.to_numpy()).all(axis=1).argmax())
        if kept or last_group:
            yield pd.concat([*kept, batch.iloc[:last_group]], ignore_index=True)
        kept = [batch.iloc[last_group:]]
    if kept:
        yield pd.concat(kept, ignore_index=True)


def by_group(rows: DataFrame, key: list[str], work: Callable[[dict[str, np.ndarray]], Iterable[tuple]],
             schema: str) -> DataFrame:
    """Apply ``work`` to each group of rows with equal ``key`` (whole numbers, no nulls).

    Groups follow each other in sorted partitions, so many small groups cost no
    more than their rows.  ``work`` gets a group's columns as arrays and returns rows of ``schema``.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, key):
            keys = frame[key].to_numpy()
            starts = np.r_[0, 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)), len(frame)]
            columns = {name: frame[name].to_numpy() for name in frame.columns}
            yield pd.DataFrame([row for begin, end in zip(starts[:-1], starts[1:])
                                for row in work({name: column[begin:end] for name, column in columns.items()})],
                               columns=names)

    return rows.repartition(*key).sortWithinPartitions(*key).mapInPandas(run, schema)
