"""Draw the texts that look most like a target collection.

Words and pairs of neighbouring words are counted in hash buckets, once over the texts and once over the
target.  A bucket that is commoner in the target has a positive gain, and a text weighs
as much as its average gain.  Adding Gumbel noise to the weights and taking the highest scores draws texts
without replacement, each with a chance in proportion to its importance.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from presswatch.llm.common import pieces, written

# Words are runs of digits, letters a to z and characters beyond ASCII; all else separates.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATOR = re.compile(SEPARATORS)


def word_buckets(text: str, splitter: Split, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words.

    A run's bucket is the checksum of its words joined by one space.  The
    splitter gives each word's place; neighbouring places make up a run.
    """
    codes: list[int] = []
    carried: list[bytes] = []  # words of the piece before that runs may start with
    n_words = 0
    for piece in pieces(text.encode("utf-8", "replace").lower().decode(), SEPARATOR):  # bytes lower A-Z only
        places = [place for _, place in splitter.pre_tokenize_str(piece)]
        n_words += len(places)
        words = carried + [piece[start:end].encode() for start, end in places]
        runs = list(map(zlib.crc32, words))
        codes += runs[len(carried):]
        for length in range(2, longest + 1):
            runs = list(map(zlib.crc32, words[length - 1:], map(zlib.crc32, repeat(b" "), runs)))
            codes += runs[max(0, len(carried) - length + 1):]
        carried = words[max(0, len(words) - longest + 1):]
    return n_words, np.array(codes, np.int64) % buckets


def bucketed(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``n_words`` and the buckets of every text, as a packed array of 32-bit numbers (16-bit ones if they do)."""
    kind = bucket_type(buckets)

    @F.pandas_udf("n_words long, buckets binary")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        splitter = Split(Regex(SEPARATORS), "removed")
        for batch in batches:
            rows = [word_buckets(text or "", splitter, buckets, longest) for text in batch]
            yield pd.DataFrame([(n, codes.astype(kind).tobytes()) for n, codes in rows], columns=["n_words", "buckets"])

    rest = [name for name in texts.columns if name != "text"]
    return texts.select(*rest, count("text").alias("counted")).select(*rest, "counted.*")


def bucket_type(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def histogram(counted: DataFrame, buckets: int) -> np.ndarray:
    """Features in every bucket over all rows; ``buckets`` numbers, however many rows there are."""
    kind = bucket_type(buckets)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for codes in batch["buckets"]:
                total += np.bincount(np.frombuffer(codes, kind), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "features": total[filled]})

    sums = (counted.select("buckets").mapInPandas(add_up, "bucket long, features long")
            .groupBy("bucket").agg(F.sum("features").alias("features")).toPandas())
    whole = np.zeros(buckets, np.int64)
    whole[sums["bucket"].to_numpy(int)] = sums["features"].to_numpy(int)
    return whole


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of every bucket's share in the target to its share in the source, in thousandths."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance(docs: DataFrame, target: DataFrame, percent: int = 25, buckets: int = 10_000, longest: int = 2,
               least_words: int = 20, seed: int = 7) -> DataFrame:
    """How much every text resembles the target, and the place at which it is drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` a ``text``.  Returns a row per row:
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.  Of the texts with at
    least ``least_words`` words, ``percent`` in a hundred are drawn, by falling
    score and then rising id; the others have a null rank.  A null or empty text has no features and weight 0.
    Rows that repeat are scored alike and drawn one by one.
    """
    counted = written(bucketed(docs.select("doc_id", "text"), buckets, longest))
    gain = gains(histogram(counted, buckets), histogram(bucketed(target.select("text"), buckets, longest), buckets))
    kind = bucket_type(buckets)

    @F.pandas_udf("n_features long, weight long")
    def weigh(packed: pd.Series) -> pd.DataFrame:
        rows = [np.frombuffer(codes, kind) for codes in packed]
        return pd.DataFrame([(len(codes), int(gain[codes].sum()) // max(1, len(codes))) for codes in rows],
                            columns=["n_features", "weight"])

    scored = written(counted.select("doc_id", "n_words", weigh("buckets").alias("w"))
                     .select("doc_id", "n_words", "w.*", (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score")))
    # Scores are whole thousandths of a log ratio plus noise, so there are some ten thousand of them at any size.
    levels = scored.where(F.col("n_words") >= least_words).groupBy("score").agg(F.count("*").alias("alike"))
    higher = F.sum("alike").over(Window.orderBy(F.desc("score"))) - F.col("alike")
    quota = F.floor(F.sum("alike").over(Window.partitionBy()) * percent / 100)
    levels = levels.select(F.col("score").alias("level"), higher.alias("higher"), quota.alias("quota")).where("higher < quota")
    large = F.col("n_words") >= least_words
    place = F.row_number().over(Window.partitionBy("level").orderBy(F.col("doc_id").asc_nulls_last()))
    drawn = scored.where(large).join(F.broadcast(levels), F.col("score") == F.col("level")).withColumn(
        "rank", F.col("higher") + place)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= F.col("quota"), F.col("rank")))
    rest = scored.join(F.broadcast(levels), large & (F.col("score") == F.col("level")), "left_anti")
    names = ["doc_id", "n_features", "weight", "score"]
    return drawn.select(*names, "rank").union(rest.select(*names, F.lit(None).cast("long").alias("rank")))


def drawn_texts(docs: DataFrame, target: DataFrame, percent: int = 25) -> DataFrame:
    """The drawn rows themselves, all columns; every copy of an id that is drawn at least once."""
    ids = importance(docs, target, percent).where("rank is not null").select("doc_id").distinct()
    return docs.join(ids, "doc_id", "left_semi").select(docs.columns)
