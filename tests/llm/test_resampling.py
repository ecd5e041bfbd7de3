"""Importance resampling against plain arithmetic and a plain sort, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from reckon.llm import resampling

SCHEMA = "doc_id long, text string, rank string, n_words string"


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_scores_and_ranks_match_plain_arithmetic(spark, longest):
    settings = resampling.Settings(longest=longest, buckets=50, min_words=5, percent=30, runs=4)
    r = random.Random(3)
    texts = [" ".join(r.choice(["Tax", "law", "é1", "cat-dog", "x_y", "@@"]) for _ in range(r.randint(0, 30))) for _ in range(80)] + [None, "", "--", "ÀB 12"]
    target = ["tax law tax", None, "cat é1 law"]
    docs = spark.createDataFrame([(i, x, "a", "b") for i, x in enumerate(texts)], SCHEMA).repartition(5)
    found = {x.doc_id: x for x in resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), settings).collect()}

    def counts(texts):
        return Counter(zlib.crc32(x.encode()) % 50 for text in texts for x in features(text, longest)[1])

    s, t = counts(texts), counts(target)
    want = []
    for i, text in enumerate(texts):
        words, own = features(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in (zlib.crc32(x.encode()) % 50 for x in own)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)))
    assert {i: (x.n_features, x.weight, x.score) for i, x in found.items()} == {x[0]: x[1:4] for x in want}
    long_enough = sorted((x for x in want if x[4] >= 5), key=lambda x: (-x[3], x[0]))
    drawn = [x[0] for x in long_enough[: 30 * len(long_enough) // 100]]
    assert {i: x.rank for i, x in found.items() if x.rank} == {i: n for n, i in enumerate(drawn, 1)}


@pytest.mark.parametrize("runs", [1, 3, 40])
def test_ranks_are_exact_with_many_equal_scores(spark, runs):
    r = random.Random(runs)
    rows = [(i, 7 if r.random() < 0.6 else r.randint(-50, 50)) for i in range(3000)] + [(None, 7), (None, 7)]
    made = spark.createDataFrame(rows, "doc_id long, score long").repartition(6)
    found = resampling.rank_by_score(made, runs).orderBy("rank").collect()
    assert [x["rank"] for x in found] == [*range(1, len(rows) + 1)]
    assert [(x.doc_id, x.score) for x in found] == sorted(rows, key=lambda x: (-x[1], x[0] is None, x[0]))


def test_nothing_is_drawn_from_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(empty, empty.select("text")).collect() == []
