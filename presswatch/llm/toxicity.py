"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another.  Each model sees which words and beginnings of words a
text holds and the probabilities that the earlier models gave.  While training, those
probabilities come from models that had not seen the text (out-of-fold), so a later model learns
how far it can trust them.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+")
FOLDS = 5


def tokens(text: str) -> set[str]:
    """The distinct words of a text and their beginnings, which inflected forms of a word share."""
    words = set(TOKEN.findall(text.lower()))
    return words.union([word[:length] + "-" for word in words for length in (4, 5) if len(word) > length])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_linear(rows: np.ndarray, target: np.ndarray, start: np.ndarray | None = None,
               penalty: float = 0.3) -> np.ndarray:
    """Logistic regression by Newton steps, from ``start`` if given; the last weight is the intercept."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    weights, ridge = np.zeros(rows.shape[1]) if start is None else start, penalty * np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    step = np.ones(1)
    while np.abs(step).max() > 1e-3:  # the penalty makes the loss strictly convex
        p = sigmoid(rows @ weights)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, rows.T @ (target - p) - ridge @ weights)
        weights = weights + step / max(1.0, np.abs(step).max() / 4)
    return weights


def telling_words(sets: list[set[str]], target: np.ndarray, count: int) -> list[str]:
    """Words whose presence differs most between the classes, by a two-proportion z score."""
    yes, no = Counter(), Counter()
    for words, positive in zip(sets, target):
        (yes if positive else no).update(words)
    a, b = max(1, int(target.sum())), max(1, int((1 - target).sum()))
    z = {}
    for word in yes.keys() | no.keys():
        pooled = (yes[word] + no[word] + 1) / (a + b + 2)
        z[word] = abs(yes[word] / a - no[word] / b) / np.sqrt(pooled * (1 - pooled) * (1 / a + 1 / b))
    return sorted(z, key=lambda word: (-z[word], word))[:count]


def fit_chain(texts: list[str], labels: np.ndarray, words_per_category: int = 200) -> tuple[dict[str, int], list]:
    """(vocabulary, weights of each category) for the columns of ``labels`` in order."""
    sets = [tokens(text) for text in texts]
    chosen = {word for target in labels.T for word in telling_words(sets, target, words_per_category)}
    vocabulary = {word: i for i, word in enumerate(sorted(chosen))}
    rows = np.zeros((len(texts), len(vocabulary)))
    for i, words in enumerate(sets):
        rows[i, [vocabulary[w] for w in words & vocabulary.keys()]] = 1
    fold, models = np.arange(len(texts)) % FOLDS, []
    for target in labels.T:
        models.append(fit_linear(rows, target))
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            if (fold == k).any():
                weights = fit_linear(rows[fold != k], target[fold != k], models[-1])
                unseen[fold == k] = sigmoid(rows[fold == k] @ weights[:-1] + weights[-1])
        rows = np.hstack([rows, unseen[:, None]])
    return vocabulary, models


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str], most_labelled: int = 4000) -> DataFrame:
    """Probability of each category for every text.

    ``categories`` maps names, in chain order, to SQL conditions on ``labels``.  Learns from
    at most ``most_labelled`` labelled rows of ``docs``, chosen by a hash of the
    id.  Returns ``doc`` (the row as it came) and one probability per category.  A null or empty text
    has probability 0 throughout, as has every text if no row is labelled.
    """
    marks = [F.coalesce(F.expr(test).cast("int"), F.lit(0)) for test in categories.values()]
    wanted = (labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.array(*marks)).alias("marks"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(wanted), "doc_id").collect()
    rows = sorted(rows, key=lambda row: (row.doc_id * 2654435761 % 2 ** 32, row.text))[:most_labelled]
    fitted = fit_chain([r.text for r in rows], np.array([r.marks for r in rows], float)) if rows else ({}, [])
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps(fitted))

    @F.pandas_udf(", ".join(f"`{name}` double" for name in categories))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, models = pickle.loads(model.value)
        known = vocabulary.keys()
        for texts in batches:
            chances = np.zeros((len(texts), len(categories)))
            for i, text in enumerate(texts):
                if text and models:
                    places = [vocabulary[word] for word in tokens(text) & known]
                    for k, weights in enumerate(models):
                        chances[i, k] = sigmoid(weights[places].sum() + weights[-1]
                                                + chances[i, :k] @ weights[len(vocabulary):len(vocabulary) + k])
            yield pd.DataFrame(chances, columns=list(categories))

    return docs.select(F.struct("*").alias("doc"), predict("text").alias("p")).select("doc", "p.*")
