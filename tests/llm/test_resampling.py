"""Resampling towards a target against a plain version, on small rows made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from presswatch.llm import common, resampling
from tests.llm.test_operators import odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(lower(text or ""))
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in features]


def plain_resample(docs: list[tuple], target: list[str | None]) -> dict:
    own = {i: plain_features(text) for i, text in docs}
    s = Counter(b for _, features in own.values() for b in features)
    t = Counter(b for text in target for b in plain_features(text)[1])
    rows = {}
    for i, (_, features) in own.items():
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
                for b in features]
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain) // len(gain) if gain else 0
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    large = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(large[:25 * len(large) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_importance_equals_plain_version(spark):
    rows = list(enumerate(odd_texts() + ["Éa ÀB É 42nd x y " * 10]))
    target = [rows[12][1], None, "", rows[13][1][:200]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = resampling.importance(docs, spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"))
    assert {r.doc_id: (r.n_features, r.weight, r["score"], r["rank"]) for r in found.collect()} == plain_resample(rows, target)


def test_pieces_of_a_long_text_lose_no_pair(monkeypatch):
    text = " ".join(f"w{i}, Q{i % 7}" for i in range(300))
    splitter = Split(Regex(resampling.SEPARATORS), "removed")
    whole = resampling.word_buckets(text, splitter, 10000, 3)
    monkeypatch.setattr(common.pieces, "__defaults__", (50,))
    cut = resampling.word_buckets(text, splitter, 10000, 3)
    assert whole[0] == cut[0] == 600 and len(cut[1]) == 600 + 599 + 598
    assert sorted(whole[1]) == sorted(cut[1])


def test_empty_tables_copies_and_missing_ids(spark):
    schema = "doc_id long, text string, score string"  # a column named like a result
    none = spark.createDataFrame([], schema)
    assert resampling.importance(none, none).count() == 0
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(1, text, "x")] * 6 + [(None, text, "y"), (2, "few words", None)], schema)
    rows = resampling.importance(docs, none, percent=50).collect()
    assert len(rows) == 8 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    drawn = resampling.drawn_texts(docs, docs, percent=50)
    assert drawn.columns == docs.columns and drawn.count() >= 3
