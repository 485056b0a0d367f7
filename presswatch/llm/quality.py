"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects texts whose measure lies above a cutoff.  Cutoffs are chosen per
stratum (language) on labelled texts: a cutoff is accepted only if an exact
binomial test shows that it rejects at most its share of ``risk`` of the good texts; the rules
share ``risk`` evenly, so all of them together reject no more than that.  The
tests of a stratum walk from the loosest cutoff to tighter ones and stop at the
first failure, so they need no correction along the way; across rules and
strata the error level is divided by their number.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.common import stored

SYMBOLS = "#*$%&|<>"
MEASURES_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                   "n_capitals long, n_marks long")
# Measures between 0 and 1 that the rules cut; higher is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "capitals": "n_capitals / word_chars",
    "marks": "n_marks / word_chars",
}
STEPS = 100  # cutoffs tried per rule: 0.99, 0.98, ... 0.00


def measure(text: str) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES_SCHEMA``."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    counts = Counter(windows)
    if len(counts) < len(windows):
        counted = 0  # words before this place are dealt with
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated += start + 3 - max(start, counted)
                counted = start + 3
    letters_and_digits = sum(map(len, words)) and sum(map(str.isalnum, text))
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            sum(map(str.isupper, text)), word_chars - letters_and_digits)


def measure_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in MEASURES_SCHEMA.split(", ")]
    for texts in batches:
        yield pd.DataFrame([measure(text or "") for text in texts], columns=names)


def binomial_tail(rejected: int, good: int, risk: float) -> float:
    """Chance of at most ``rejected`` rejections among ``good`` texts if each had probability ``risk``."""
    logs = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
            + k * math.log(risk) + (good - k) * math.log1p(-risk) for k in range(rejected + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoff(counts: dict[int, int], risk: float, error: float) -> float | None:
    """Lowest accepted cutoff of one rule in one stratum; None if not even the loosest can be vouched for.

    ``counts`` has the good texts by step (the measure times ``STEPS``, rounded down).
    """
    good, rejected, accepted = sum(counts.values()), counts.get(STEPS, 0), None
    for step in range(STEPS - 1, -1, -1):
        rejected += counts.get(step, 0)
        if rejected > risk * good or binomial_tail(rejected, good, risk) > error:
            break
        accepted = step / STEPS
    return accepted


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Cutoffs by stratum: columns ``stratum`` and ``cutoffs``, a map from rule to cutoff.

    ``measured`` has doc_id, stratum and the measures; ``labels`` has doc_id and
    quality (1 good).  All labelled texts take part, each once.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    steps = F.explode(F.create_map(*[part for name, rule in RULES.items()
                                     for part in (F.lit(name), step_of(rule))])).alias("rule", "step")
    counts = (measured.join(good, "doc_id", "left_semi").where("word_chars > 0").dropDuplicates(["doc_id"])
              .select("stratum", steps).groupBy("stratum", "rule", "step").count())
    strata = max(1, counts.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = {rule: choose_cutoff(dict(zip(own["step"], own["count"])), risk / len(RULES), error / len(RULES) / strata)
                  for rule, own in rows.groupby("rule")}
        return pd.DataFrame({"stratum": [rows["stratum"].iloc[0]],
                             "cutoffs": [{rule: cutoff for rule, cutoff in chosen.items() if cutoff is not None}]})

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoffs map<string, double>")


def step_of(rule: str) -> Column:
    return F.floor(F.least(F.expr(rule), F.lit(1.0)) * STEPS).cast("int")


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Measures and verdict of every text.

    ``docs`` needs doc_id, text and lang; rows that repeat are judged alike.
    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows.  ``kept`` is false for those, and else false only if a
    rule of the text's language rejects it.  A language with too few labelled
    texts for a guarantee has no such rule.  A null text has no words and fails.
    """
    measures = F.pandas_udf(measure_all, MEASURES_SCHEMA)
    measured = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"),
                                  measures("text").alias("m")).select("doc_id", "stratum", "m.*"))
    cutoffs = fit_cutoffs(measured, labels, risk, error)
    rejected = F.lit(False)
    for name, rule in RULES.items():
        # A text on the cutoff's own step is rejected, as it was counted when the cutoff was chosen.
        rejected |= F.coalesce(step_of(rule) >= F.round(F.col("cutoffs")[name] * STEPS), F.lit(False))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(cutoffs, "stratum", "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected))
