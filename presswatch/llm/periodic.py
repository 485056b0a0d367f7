"""Find stretches of a text that repeat themselves, and keep one turn of each.

A word that also stood ``period`` words earlier continues a match on the diagonal of that lag.  The words
are gone through in order; each lengthens the match on its diagonal, and a match that ends long enough is a run.

Every word would have a diagonal for each of its earlier occurrences, which is a square number of them in a text of
few different words.  Only few can belong to a run: where a run of period p repeats, the p words (or up to
2p - 1) from a place on stood last exactly p words before.  So windows of 1, 2, 4, ... words are
compared, each only with its last occurrence, and for each size only lags from just over half of it up to all of it count.
That finds every run in a time that grows with the length of the text times its logarithm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS_SCHEMA = "words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_runs(words: list[bytes], least_words: int = 6, least_turns: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run has ``least_turns`` times its smallest period and ``least_words`` words or more, and can't be extended.
    """
    found: list[tuple[int, int, int]] = []
    windows: dict[int, bytes | int] = dict(enumerate(words))  # place -> name of the window that starts there
    size = 1
    while windows and least_turns * (size // 2 + 1) <= len(words):
        last: dict[bytes | int, int] = {}
        begun = lag = 0  # the active diagonal, and the place where its match began
        previous = -1

        def end_match() -> None:
            start, end = begun - lag, previous + size
            if lag and end - start >= max(least_words, least_turns * lag):
                found.append((start, end - start, lag))

        for place, name in windows.items():
            back = place - last.get(name, place)
            last[name] = place
            if not size < 2 * back <= 2 * size:
                back = 0
            if back != lag or place != previous + 1:
                end_match()
                begun, lag = place, back
            previous = place
        end_match()
        # Windows twice as long are worth naming only where both halves occur again.
        counts, names = Counter(windows.values()), {}
        again = {place: name for place, name in windows.items() if counts[name] > 1}
        windows = {place: names.setdefault((name, again[place + size]), len(names))
                   for place, name in again.items() if place + size in again}
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first turn."""
    kept, dropped_to = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[dropped_to:max(dropped_to, start)]
        dropped_to = max(dropped_to, end)
    return kept + words[dropped_to:]


def collapse_runs(docs: DataFrame, least_words: int = 6, least_turns: int = 4) -> DataFrame:
    """The runs of every text, and the text with one turn of each.

    ``docs`` needs ``text``.  Returns ``doc`` (the row as it came), ``words`` (their number), ``runs`` (start word,
    length and period, by start and period) and ``collapsed``, the words kept, joined by one space.  A null or empty text has no words, no
    runs and an empty ``collapsed``.  Rows that repeat are treated one by one.
    """
    @F.pandas_udf(RUNS_SCHEMA)
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").encode("utf-8", "replace").split()  # bytes split at ASCII white space only
                runs = find_runs(words, least_words, least_turns)
                rows.append((len(words), [dict(zip(("start", "length", "period"), run)) for run in runs],
                             b" ".join(without_repeats(words, runs)).decode()))
            yield pd.DataFrame(rows, columns=["words", "runs", "collapsed"])

    return docs.select(F.struct("*").alias("doc"), collapse("text").alias("r")).select("doc", "r.*")
