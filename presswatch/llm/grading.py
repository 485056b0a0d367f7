"""Grade texts by a naive Bayes support vector machine.

A text is the set of its character n-grams.  Each n-gram counts as much as the log of how much
commoner it is among good texts than among poor ones (naive Bayes), and a linear model with hinge loss is fitted on those values by
dual coordinate descent.  A word that repeats the one before is written as a mark of its own, so that
n-grams also see stuttering text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.common import pieces

LONGEST = 3
SLOT_BITS = 18
REPEATED = "\x01"
SPACE = re.compile(" ")


def gram_slots(text: str) -> np.ndarray:
    """Hash slots of the distinct n-grams of 1 to ``LONGEST`` characters of the whole text, in order."""
    seen = np.zeros(1 << SLOT_BITS, bool)
    before, tail = "", ""
    for piece in pieces(text, SPACE):
        words = piece.split(" ")
        marked = tail + " ".join([REPEATED if word == last and word else word for word, last in zip(words, [before, *words])])
        codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST, len(codes))):
            grams = grams[:len(codes) - n] * np.uint32(0x9E3779B1) + codes[n:]
            seen[(grams * np.uint32(0x85EBCA6B) ^ np.uint32(n)) >> np.uint32(32 - SLOT_BITS)] = True
        before, tail = words[-2] if len(words) > 1 else "", marked[1 - LONGEST:]
    return np.flatnonzero(seen).astype("<i4")


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per slot, the log of its share among good texts over that among poor ones, each count raised by one."""
    counts = np.ones((2, 1 << SLOT_BITS))
    for slots, is_good in zip(rows, good):
        counts[int(is_good), slots] += 1
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def fit_grades(rows: list[np.ndarray], good: np.ndarray, cost: float = 0.01, tolerance: float = 1e-3) -> np.ndarray:
    """Weight of every slot and, last, the intercept.

    Dual coordinate descent: each text has a multiplier between 0 and ``cost``, and is visited in turn to set it
    where the hinge loss is least, until no multiplier moves the weights by more than ``tolerance``.
    """
    ratios = log_count_ratios(rows, good)
    values, signs = [ratios[slots] for slots in rows], np.where(good, 1.0, -1.0)
    norms = np.array([own @ own + 1 for own in values])
    weights, multipliers = np.zeros(len(ratios) + 1), np.zeros(len(rows))
    order, largest = np.random.default_rng(0), tolerance + 1
    while largest > tolerance:
        largest = 0.0
        for i in order.permutation(len(rows)):
            margin = signs[i] * (weights[rows[i]] @ values[i] + weights[-1])
            new = min(max(multipliers[i] + (1 - margin) / norms[i], 0.0), cost)
            step, multipliers[i] = new - multipliers[i], new
            if step:
                weights[rows[i]] += step * signs[i] * values[i]
                weights[-1] += step * signs[i]
                largest = max(largest, abs(step) * norms[i] ** 0.5)
    weights[:-1] *= ratios
    return weights.astype(np.float32)


def grade(docs: DataFrame, training: DataFrame, most_labelled: int = 4000) -> DataFrame:
    """How likely every text is good, from 0 to 1.

    ``docs`` needs doc_id and text, ``training`` doc_id and quality (1 good, 0 poor, null unknown).  Learns
    from at most ``most_labelled`` of the documents in ``training`` that have a text, chosen by a hash of the id; one that is
    labelled both ways counts as good, and of several texts with one id one is taken.  Returns ``doc`` (the row as it came) and ``score``.  An
    empty or null text has the score that a text without any known n-gram has; without training rows every score is 0.5.
    """
    @F.pandas_udf("binary")
    def slots_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: gram_slots(text).tobytes())

    known = docs.where("text is not null").select("doc_id", "text")
    labelled = training.where("quality is not null").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    chosen = (labelled.join(known.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    rows = (known.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", slots_of("text").alias("slots"))
            .groupBy("doc_id").agg(F.first("good").alias("good"), F.min("slots").alias("slots")).toPandas()
            .sort_values("doc_id"))
    weights = (fit_grades([np.frombuffer(slots, "<i4") for slots in rows["slots"]], rows["good"].to_numpy(bool))
               if len(rows) else np.zeros((1 << SLOT_BITS) + 1, np.float32))
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = model.value
        for texts in batches:
            margins = np.array([fitted[gram_slots(text or "")].sum() + fitted[-1] for text in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(2 * margins, -700, 700))))

    return docs.select(F.struct("*").alias("doc"), score("text").alias("score"))
