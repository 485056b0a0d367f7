"""Quality grades: accuracy on texts kept from training, the solver's optimum, and odd rows; all texts are made up."""

import random

import numpy as np

from presswatch.llm import grading


def made_up(count: int) -> list[tuple[int, str, int]]:
    """(id, text, quality); poor texts stutter, shout or are strewn with signs."""
    rng, rows = random.Random(3), []
    for i in range(count):
        words = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 7))) for _ in range(60)]
        poor = i % 4 == 0
        if poor:
            words = [[w] * 5 for w in words] if i % 3 == 0 else [[w + "$%"] for w in words] if i % 3 == 1 else [[w.upper()] for w in words]
            words = [w for group in words for w in group]
        rows.append((i, " ".join(words), int(not poor)))
    return rows


def test_accuracy_on_held_out_texts(spark):
    rows = made_up(300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {r.doc.doc_id: r["score"] for r in grading.grade(docs, docs.where("doc_id < 200")).collect()}
    right = [(scores[i] >= 0.5) == bool(quality) for i, _, quality in rows if i >= 200]
    assert np.mean(right) >= 0.95 and all(0 <= s <= 1 for s in scores.values())


def test_fit_reaches_the_least_hinge_loss():
    rows = made_up(60)
    slots, good = [grading.gram_slots(text) for _, text, _ in rows], np.array([q == 1 for *_, q in rows])
    ratios, cost = grading.log_count_ratios(slots, good), 0.01
    fitted = grading.fit_grades(slots, good, cost, 1e-6).astype(float)
    x = np.zeros((len(rows), len(ratios) + 1))
    for i, own in enumerate(slots):
        x[i, own], x[i, -1] = ratios[own], 1
    used = np.flatnonzero(np.abs(x).sum(axis=0))
    weights = np.append(fitted[:-1] / np.where(ratios == 0, 1, ratios), fitted[-1])[used]

    def loss(w: np.ndarray) -> float:
        return 0.5 * w @ w + cost * np.maximum(0, 1 - np.where(good, 1, -1) * (x[:, used] @ w)).sum()

    rng, least = np.random.default_rng(0), loss(weights)
    for size in (1e-4, 1e-3, 1e-2):
        for _ in range(50):
            assert loss(weights + size * rng.standard_normal(len(used)) / len(used) ** 0.5) >= least - 1e-6


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string"  # a column named like the result
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "text " * 3, None), (3, "ab " * 500_000, "c")], schema)
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in grading.grade(docs, nothing).collect()] == [0.5] * 5
    labels = spark.createDataFrame([(3, 1), (3, None), (2, 0), (9, 1)], "doc_id long, quality int")
    rows = grading.grade(docs, labels).collect()
    assert len(rows) == 5 and len({r["score"] for r in rows if not r.doc.text}) == 1
    assert grading.grade(docs.limit(0), labels).count() == 0


def test_long_texts_are_read_to_their_end():
    text = "word " * 300_000
    assert len(grading.gram_slots(text + "Q#")) > len(grading.gram_slots(text))
    assert set(grading.gram_slots("a b c")) <= set(grading.gram_slots("a b c " * 400_000))
