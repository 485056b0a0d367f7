"""Runs of repeated words against a search over all stretches, on small rows made up for the test."""

import random

import pytest

from presswatch.llm.periodic import collapse_runs, find_runs, without_repeats


def plain_runs(words: list, least_words: int = 6, least_turns: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // least_turns + 1):
        start = 0
        while start < len(words) - period:
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_turns * period) and not any(
                    all(words[i] == words[i - shorter] for i in range(start + shorter, end)) for shorter in range(1, period)):
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("alphabet", [1, 2, 3])
def test_runs_equal_those_of_a_full_search(alphabet):
    rng = random.Random(alphabet)
    for _ in range(400):
        words: list[int] = []
        while len(words) < rng.randint(0, 60):
            words += [rng.randrange(alphabet) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 2, 4, 5])
        assert find_runs(words) == plain_runs(words), words


def test_overlapping_and_nested_runs():
    words = ("a a a a a a b " * 5 + "c").split()
    runs = find_runs(words)
    assert (0, 35, 7) in runs and (0, 6, 1) in runs and (7, 6, 1) in runs
    assert runs == plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    assert without_repeats(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_a_very_long_stutter_ends():
    assert find_runs(["x"] * 300_000) == [(0, 300_000, 1)]


def test_texts(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "x  y\n" * 4 + "end", None), (3, "x  y\n" * 4 + "end", None), (4, "once only", "d")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert [(r.words, [tuple(run) for run in r.runs], r.collapsed) for r in sorted(found, key=lambda r: r.doc.doc_id)] == [
        (0, [], ""), (0, [], ""), (9, [(0, 8, 2)], "x y end"), (9, [(0, 8, 2)], "x y end"), (1, [], "once only")]
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
