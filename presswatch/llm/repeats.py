"""Remove passages that occur earlier, byte for byte.

A passage is repeated if a string of ``LENGTH`` bytes occurs earlier.  Such strings are
found by sorting suffixes, but not all of them: every string of that length
names one place within itself, its anchor, by its content alone, so equal strings have
equal anchors, and one suffix per anchor is enough.

1. Suffixes are dealt to buckets by sampled splitters over their leading bytes, sorted
   there, and compared with their neighbours.  What lies across a boundary between buckets is settled afterwards.
   Suffixes that agree with an earlier one throughout, text before the anchor included, are repeated.
2. Where suffixes agree at the anchor but not throughout, a passage begins or
   ends.  Only there all strings are cut out, sorted by multikey quicksort and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswatch.llm.common import only_with, stored, whole_groups

LENGTH = 100
LEAD = 32  # bytes at the anchor that codes are made of; a power of two
PLACES = LENGTH - LEAD + 1  # where the anchor may lie in a string
POSITION_BITS = 32
# Occurrences of one anchor, differing around it, whose strings are compared as text in one task.
# Strings of more frequent anchors are compared by their codes, which any number of tasks can share.
MOST_TOGETHER = 20_000
BYTE_CODES = np.random.default_rng(11).integers(1, 2 ** 63, 256).astype(np.uint64)
SUFFIX_SCHEMA = "lead long, around long, doc_id long, at long, first long, last long, kind int"
# Kinds of rows: a suffix to compare; strings found to be repeated; the first suffix of its sort where others
# differ around the anchor; one next to a bucket's boundary.
SUFFIX, REPEATED, DIFFERING, BOUNDARY = range(4)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def lead_codes(data: np.ndarray) -> np.ndarray:
    """Codes of all runs of ``LEAD`` bytes."""
    code, width = BYTE_CODES[data], 1
    while width < LEAD:
        code, width = combine(code[:-width], code[width:]), width * 2
    return code


def string_codes(code: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Codes of the strings of ``LENGTH`` bytes at the given starts, from the codes of their parts."""
    end = start + LENGTH - 2 * LEAD
    return combine(combine(code[start], code[start + LEAD]), combine(code[end], code[end + LEAD]))


def suffixes(data: np.ndarray) -> np.ndarray:
    """Rows of (lead, around, at, first, last) for one text of ``LENGTH`` bytes or more.

    The strings that start from ``first`` to ``last`` have their anchor at
    ``at``; ``around`` is a code of the text that they cover.
    """
    code, strings = lead_codes(data), len(data) - LENGTH + 1
    # The anchor is the place with the smallest code; of equals, the first.
    low = np.uint64(POSITION_BITS)
    least, width = (code >> low << low) | np.arange(len(code), dtype=np.uint64), 1
    while width * 2 <= PLACES:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:strings], least[PLACES - width:])
    at = (least & np.uint64(2 ** POSITION_BITS - 1)).astype(np.int64)
    first = np.r_[0, 1 + np.flatnonzero(at[1:] != at[:-1])]
    last = np.r_[first[1:] - 1, len(at) - 1]
    place = (at[first] - first) * 128 + last - first
    around = combine(combine(string_codes(code, first), string_codes(code, last)), place.astype(np.uint64))
    return np.column_stack([code[at[first]].view(np.int64), around.view(np.int64), at[first], first, last])


def join_runs(rows: np.ndarray) -> np.ndarray:
    """(doc_id, first, last) rows sorted and joined where one run follows on another."""
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    new = np.r_[True, (rows[1:, 0] != rows[:-1, 0]) | (rows[1:, 1] > rows[:-1, 2] + 1)] if len(rows) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    return np.column_stack([rows[starts, 0], rows[starts, 1], np.maximum.reduceat(rows[:, 2], starts)]) if len(rows) else rows


def repeated_rows(runs: np.ndarray) -> np.ndarray:
    """Runs of strings known to be repeated as rows of ``SUFFIX_SCHEMA``, spread over all buckets."""
    spread = combine(runs[:, 0].view(np.uint64), runs[:, 1].view(np.uint64)).view(np.int64)
    zero = np.zeros(len(runs), np.int64)
    return np.column_stack([spread, zero, runs[:, 0], zero, runs[:, 1], runs[:, 2], zero + REPEATED])


def frame_of(*parts: np.ndarray) -> pd.DataFrame:
    rows = np.concatenate([np.zeros((0, 7), np.int64), *parts])
    return pd.DataFrame(rows, columns=[field.split()[0] for field in SUFFIX_SCHEMA.split(", ")])


def without_copies(rows: np.ndarray) -> np.ndarray:
    """Sorted suffix rows without those of rows that came twice."""
    return rows[np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)][:len(rows)]]


def find_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The suffixes of texts; those that a batch repeats are settled at once."""
    for batch in batches:
        parts = [np.zeros((0, 7), np.int64)]
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
            if len(data) >= LENGTH:
                own = suffixes(data)
                parts.append(np.column_stack([own[:, :2], np.full(len(own), doc_id), own[:, 2:], np.zeros(len(own), int)]))
        rows = np.concatenate(parts)
        rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
        rows = without_copies(rows)
        again = np.r_[False, (rows[1:, :2] == rows[:-1, :2]).all(axis=1)][:len(rows)]
        yield frame_of(rows[~again], repeated_rows(join_runs(rows[again][:, [2, 4, 5]])))


def compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the sorted suffixes of one bucket, each with the one before it."""
    def settle(frame: pd.DataFrame, at_boundary: bool) -> pd.DataFrame:
        known = frame["kind"].to_numpy() == REPEATED
        rows = without_copies(frame[~known].to_numpy())
        new_lead = np.r_[True, rows[1:, 0] != rows[:-1, 0]][:len(rows)]
        new = new_lead | np.r_[True, rows[1:, 1] != rows[:-1, 1]][:len(rows)]
        firsts = rows[new].copy()
        if at_boundary:
            firsts[:, 6] = BOUNDARY
        elif len(firsts):
            lead = np.cumsum(new_lead)[new] - 1
            firsts = firsts[np.bincount(lead)[lead] > 1]
            firsts[:, 6] = DIFFERING
        return frame_of(firsts, repeated_rows(join_runs(np.concatenate([rows[~new][:, [2, 4, 5]],
                                                                        frame[known].to_numpy()[:, [2, 4, 5]]]))))

    held = None  # the last lead so far, which may be the bucket's last
    for frame in whole_groups(batches, ["lead"]):
        leads = frame["lead"].to_numpy()
        if held is None:
            inner = int((leads == leads[0]).sum())
            yield settle(frame.iloc[:inner], True)
            frame, leads = frame.iloc[inner:], leads[inner:]
            held = frame.iloc[:0]
        if len(frame):
            yield settle(held, False)
            begin = int((leads == leads[-1]).argmax())
            yield settle(frame.iloc[:begin], False)
            held = frame.iloc[begin:]
    if held is not None:
        yield settle(held, True)


def sort_and_compare(rows: DataFrame) -> DataFrame:
    """Repeated and differing suffixes of ``rows``.  A lead of any frequency spreads over as many buckets as it needs."""
    order = ["lead", "around", "doc_id", "at"]
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInPandas(compare_neighbours, SUFFIX_SCHEMA))
    place = F.rank().over(Window.partitionBy("lead", "around").orderBy("doc_id", "at"))
    alone = F.min("around").over(Window.partitionBy("lead")) == F.max("around").over(Window.partitionBy("lead"))
    edges = (found.where(F.col("kind") == BOUNDARY).withColumn("place", place).withColumn("alone", alone)
             .withColumn("kind", F.when(F.col("place") > 1, REPEATED).when(~F.col("alone"), DIFFERING))
             .where("kind is not null").drop("place", "alone"))
    return found.where(F.col("kind") != BOUNDARY).union(edges)


def multikey_sort(words: np.ndarray) -> np.ndarray:
    """Order of the rows of ``words`` by their first word, then by the next among equals, and so on.

    Multikey quicksort, all parts at once: rows that a word tells apart from all others take no part in later ones.
    """
    order = np.argsort(words[:, 0], kind="stable")
    tied = words[order, 0]
    part = np.cumsum(np.r_[0, tied[1:] != tied[:-1]])
    for column in range(1, words.shape[1]):
        open_rows = np.flatnonzero(np.bincount(part)[part] > 1)
        if not len(open_rows):
            break
        rows, own = order[open_rows], part[open_rows]
        inner = np.lexsort((words[rows, column], own))
        order[open_rows] = rows = rows[inner]
        key, own = words[rows, column], own[inner]
        fresh = np.zeros(len(order), np.int64)
        fresh[open_rows[1:]] = (own[1:] == own[:-1]) & (key[1:] != key[:-1])
        fresh[1:] += part[1:] != part[:-1]
        part = np.cumsum(fresh)
    return order


def compare_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All strings around anchors that differ: equal ones but the first are repeated."""
    for frame in whole_groups(batches, ["lead"]):
        frame = frame.drop_duplicates(["lead", "doc_id", "first"], ignore_index=True)
        sizes = frame["piece"].map(len).to_numpy()
        data = np.frombuffer(b"".join(frame["piece"]) + bytes(8), np.uint8)
        counts = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(frame)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = (np.cumsum(sizes) - sizes)[row] + within
        # Eight bytes from every place, as one number; the last word overlaps the one before.
        eight = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(">u8").ravel().astype(np.uint64)
        steps = [*range(0, LENGTH - 8, 8), LENGTH - 8]
        words = np.column_stack([frame["lead"].to_numpy().view(np.uint64)[row], *(eight[start + step] for step in steps)])
        doc_id, begin = frame["doc_id"].to_numpy()[row], frame["first"].to_numpy()[row] + within
        by_place = np.lexsort((begin, doc_id))
        order = by_place[multikey_sort(words[by_place])]
        again = order[1:][(words[order[1:]] == words[order[:-1]]).all(axis=1)]
        yield frame_of(repeated_rows(join_runs(np.column_stack([doc_id, begin, begin])[again])))


def strings_alone(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of the pieces as a suffix of its own, told apart by two codes."""
    for batch in batches:
        parts = [np.zeros((0, 7), np.int64)]
        for doc_id, first, piece in zip(batch["doc_id"], batch["first"], batch["piece"]):
            data = np.frombuffer(piece, np.uint8)
            start = np.arange(len(data) - LENGTH + 1)
            lead, around = (string_codes(lead_codes(form), start).view(np.int64) for form in (data, data ^ 1))
            start += first
            parts.append(np.column_stack([lead, around, np.full(len(lead), doc_id), start, start, start, 0 * start]))
        yield frame_of(*parts)


def cut(text: str, first: np.ndarray, last: np.ndarray) -> tuple[int, int, str]:
    """(bytes removed, spans removed, digest of the rest) of a text whose repeated strings start in the given runs."""
    data = text.encode("utf-8", "surrogatepass")
    removed = spans = at = 0
    digest = hashlib.sha256()
    for begin, end in sorted(zip(first, last)):
        end = min(end + LENGTH, len(data))
        if begin > at or not spans:
            digest.update(data[at:begin])
            spans += 1
            at = begin
        removed += max(0, end - at)
        at = max(at, end)
    digest.update(data[at:])
    return removed, spans, digest.hexdigest()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every text without the bytes that a string of 100 bytes with an earlier start covers.

    ``docs`` needs doc_id and text.  Earlier means a smaller id, or an earlier start in
    the same text; overlaps count.  Returns a row per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``.  A null text is empty.  Rows without an id stay whole and are compared with
    nothing; rows that repeat an id are taken for copies of one row.
    """
    text = F.coalesce("text", F.lit(""))
    plain = stored(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                               F.sha2(text.cast("binary"), 256).alias("kept_sha256")))
    firsts = stored(plain.where(f"doc_id is not null and n_bytes >= {LENGTH}").groupBy("kept_sha256").agg(F.min("doc_id").alias("original")))
    known = docs.where("doc_id is not null").select("doc_id", "text")

    found = sort_and_compare(known.mapInPandas(find_suffixes, SUFFIX_SCHEMA))
    differing = found.where(F.col("kind") == DIFFERING)
    parts_of = differing.groupBy("doc_id").agg(F.collect_list(F.struct("lead", "first", "last")).alias("parts"))

    @F.pandas_udf("array<binary>")
    def pieces(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([[data[begin:end + LENGTH] for begin, end in zip(*own)]
                          for data, *own in zip((text.encode("utf-8", "surrogatepass") for text in texts), first, last)])

    around = (only_with(known, differing).where("text is not null").join(parts_of, "doc_id")
              .withColumn("pieces", pieces("text", "parts.first", "parts.last"))
              .select("doc_id", F.explode(F.arrays_zip("parts", "pieces")).alias("p"))
              .select("doc_id", "p.parts.lead", "p.parts.first", F.col("p.pieces").alias("piece"))
              .where(F.length("piece") >= LENGTH))
    frequent = stored(differing.groupBy("lead").count().where(F.col("count") > MOST_TOGETHER).select("lead"))
    compared = (around.join(frequent, "lead", "left_anti").repartitionByRange("lead").sortWithinPartitions("lead")
                .mapInPandas(compare_strings, SUFFIX_SCHEMA))
    if not frequent.isEmpty():
        alone = around.join(frequent, "lead", "left_semi").select("doc_id", "first", "piece")
        compared = compared.union(sort_and_compare(alone.mapInPandas(strings_alone, SUFFIX_SCHEMA))
                                  .where(F.col("kind") == REPEATED))
    runs = stored(found.where(F.col("kind") == REPEATED).union(compared).select("doc_id", "first", "last"))

    @F.pandas_udf("n_removed long, n_spans long, rest string")
    def rest(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(*row) for row in zip(texts, first, last)], columns=["n_removed", "n_spans", "rest"])

    copies = plain.join(firsts, "kept_sha256").where("doc_id <> original").select("doc_id")
    touched = runs.join(copies, "doc_id", "left_anti")
    runs_of = touched.groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    shortened = (only_with(known, touched).join(runs_of, "doc_id")
                 .select("doc_id", rest(text, "first", "last").alias("r")).select("doc_id", "r.*").dropDuplicates(["doc_id"]))
    copy = F.col("original").isNotNull() & (F.col("original") != F.col("doc_id"))
    return (plain.join(firsts, "kept_sha256", "left").join(shortened, "doc_id", "left")
            .select("doc_id", "n_bytes",
                    F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
                    F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(copy, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("rest", "kept_sha256")).alias("kept_sha256")))
