"""Importance resampling against a plain sort over small made-up collections."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tideway.llm import resampling


def expected(docs, target, percent, least):
    def buckets(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)]

    s, t = (Counter(b for _, text in rows for b in buckets(text)) for rows in (docs, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for own, text in docs:
        found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if own is None else own}".encode()).hexdigest()[:8], 16)
        rows.append((own, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    drawn = percent * len(able) // 100
    ranks = {}
    for k, r in enumerate(able[:drawn]):
        ranks.setdefault(r, []).append(k + 1)
    return sorted((*r, ranks[r].pop(0) if ranks.get(r) else None) for r in rows if r[0] is not None), drawn


@pytest.mark.parametrize("keys_at_once", [3, 10_000])
def test_the_best_scores_are_drawn(spark, monkeypatch, keys_at_once):
    monkeypatch.setattr(resampling, "KEYS_AT_ONCE", keys_at_once)  # a small limit makes the selection take many rounds
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma7", "straße", "x", "ÉCOLE", "漢字"]
    text = lambda: " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(0, 12)))
    docs = [(k, text()) for k in range(400)] + [(900, None), (901, ""), (902, "-- ,"), (903, "word " * 20_000)] + [(7, "alpha beta gamma7 x")] * 5
    target = [(k, "alpha alpha straße " + text()) for k in range(30)] + [(99, None)]
    spread = spark.createDataFrame([(*d, "r", 1) for d in docs], "doc_id long, text string, rank string, id int").repartition(7)
    goal = spark.createDataFrame(target, "item_id long, text string")
    for percent, least in ((25, 4), (100, 0), (1, 200)):
        want, drawn = expected(docs, target, percent, least)
        got = resampling.resampled(spread, goal, drawn_percent=percent, least_words=least)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        rows = [tuple(r) for r in got.collect()]
        order = lambda r: tuple(math.inf if v is None else v for v in r)
        assert sorted(rows, key=order) == sorted(want, key=order)
        assert sorted(r[4] for r in rows if r[4]) == list(range(1, drawn + 1))


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c")], "doc_id long, text string")
    got = resampling.resampled(docs, docs.limit(0), drawn_percent=100, least_words=1).collect()
    assert len(got) == 3 and sorted(r["rank"] for r in got) == [1, 2, 3]
    assert resampling.resampled(docs.limit(0), docs).count() == 0


def test_longer_runs_are_features_too():
    words, found = resampling.feature_buckets("One two three", 2, 1000)
    assert words == 3 and sorted(found) == sorted(zlib.crc32(f) % 1000 for f in (b"one", b"two", b"three", b"one two", b"two three"))
