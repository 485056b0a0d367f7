"""Tell the language of a text with a string kernel.

Two texts are alike as far as they share character n-grams of one, two and three
characters; only presence counts, and each length is normalised (a blended
presence kernel).  The kernel is taken against a set of landmark texts
(Nystroem's method), and kernel ridge regression fits one score per language
against the rest.  As the kernel is an inner product of presence vectors, the landmarks fold
into one weight matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slots of the hashed presence vector for n-grams of 1, 2 and 3 characters.
SLOTS = (1 << 10, 1 << 13, 1 << 14)
PRIME = 0x9E3779B1


def presence(text: str) -> np.ndarray:
    """The normalised presence vector of the whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    # Digits, signs and white space all count as one separator.
    table = np.frompyfunc(lambda code: code if chr(code).isalpha() else 32, 1, 1)
    distinct = np.flatnonzero(np.bincount(codes)) if len(codes) else np.array([], int)
    lookup = np.zeros(distinct[-1] + 1 if len(distinct) else 1, np.uint32)
    lookup[distinct] = table(distinct).astype(np.uint32) if len(distinct) else 0
    codes = lookup[codes] if len(codes) else codes
    parts, grams = [], np.zeros(len(codes), np.uint32)
    for n, slots in enumerate(SLOTS):
        grams = grams[:len(codes) - n] * np.uint32(PRIME) + codes[n:] if len(codes) > n else codes[:0]
        seen = np.zeros(slots, np.float32)
        seen[(grams * np.uint32(PRIME)) >> np.uint32(33 - slots.bit_length())] = 1
        parts.append(seen / max(1.0, float(np.sqrt(seen.sum()))))
    return np.concatenate(parts) / np.float32(np.sqrt(len(SLOTS)))


def fit_languages(texts: list[str], languages: list[str], landmarks: int = 300, ridge: float = 1e-3) -> tuple:
    """(sorted languages, weights); ``landmarks`` texts, spread evenly over the given ones, span the model."""
    names = sorted(set(languages))
    vectors = np.stack([presence(text) for text in texts]).astype(np.float64)
    targets = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    marks = vectors[np.unique(np.linspace(0, len(vectors) - 1, min(landmarks, len(vectors))).astype(int))]
    values, axes = np.linalg.eigh(marks @ marks.T)
    solid = values > 1e-8 * values[-1]
    whiten = marks.T @ (axes[:, solid] / np.sqrt(values[solid]))  # presence vector -> Nystroem features
    features = vectors @ whiten
    gram = features.T @ features + ridge * len(vectors) * np.eye(features.shape[1])
    return names, (whiten @ np.linalg.solve(gram, features.T @ targets)).astype(np.float32)


def training_texts(docs: DataFrame, per_language: int) -> tuple[list[str], list[str]]:
    """At most ``per_language`` texts of every language, chosen by a hash of their ids."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.withColumn("place", place).where(F.col("place") <= per_language).select("doc_id").distinct()
    rows = (docs.where("lang is not null and text is not null").join(chosen, "doc_id", "left_semi")
            .select("lang", "text").collect())
    rows.sort(key=lambda row: (hash_text(row.text), row.lang))
    return [row.text for row in rows], [row.lang for row in rows]


def hash_text(text: str) -> int:
    return int(pd.util.hash_array(np.array([text], dtype=object))[0])


def detect_language(docs: DataFrame, training: DataFrame, per_language: int = 300) -> DataFrame:
    """The likeliest language of every text.

    Learns from at most ``per_language`` rows of ``training`` (doc_id, text, lang) per
    language.  Returns ``doc`` (the row as it came), ``lang_pred`` and ``score`` (0 to 1).  A null text or one
    without letters is ``und`` with score 0; so is every text if there is nothing to learn from.
    """
    texts, languages = training_texts(training, per_language)
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(pickle.dumps(fit_languages(texts, languages) if texts else None))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = pickle.loads(model.value)
        for texts in batches:
            out = [("und", 0.0)] * len(texts)
            known = [i for i, text in enumerate(texts) if fitted and text and any(map(str.isalpha, text))]
            for at in range(0, len(known), 64):
                rows = known[at:at + 64]
                scores = np.stack([presence(texts.iloc[i]) for i in rows]) @ fitted[1]
                shares = np.exp(4 * (scores - scores.max(axis=1, keepdims=True)))
                shares /= shares.sum(axis=1, keepdims=True)
                for i, row in zip(rows, shares):
                    out[i] = fitted[0][int(row.argmax())], float(row.max())
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.select(F.struct("*").alias("doc"), predict("text").alias("p")).select("doc", "p.*")
