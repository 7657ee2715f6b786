"""The toxicity model on small made-up texts, whose insults are invented words."""

from __future__ import annotations

import math
import random
from collections import Counter

from tideway.llm import toxicity

VOCABULARY = [a + b + c for a in ("ba", "ko", "mi", "ta", "ru") for b in ("la", "ne", "so") for c in ("", "t", "ndo")]


def corpus(rows: int):
    rng = random.Random(3)
    docs, labels = [], []
    for k in range(rows):
        toxic = k % 4 == 0
        found = [rng.choice(VOCABULARY) for _ in range(rng.randrange(20, 60))]
        if toxic:  # rare insults share a beginning
            for _ in range(2):
                found.insert(rng.randrange(len(found)), "zwarg" + rng.choice(VOCABULARY)[:3])
        docs.append((k, " ".join(found).capitalize() + "."))
        labels.append((k, int(toxic)))
    return docs, labels


def test_rare_insults_are_known_and_held_out_labels_are_not(spark):
    docs, labels = corpus(1500)
    odd = [(5000, None), (5001, ""), (5002, "1234 !!"), (5003, "balat " * 30_000), (5003, "Zwargbal zwargkol " + "balat " * 20), (None, "balat")]
    frame = spark.createDataFrame([(*d, 0.5, "x") for d in docs + odd], "doc_id long, text string, score double, word string")
    known = spark.createDataFrame(labels + [(5002, None), (None, 1)], "doc_id long, toxic int")
    scores = toxicity.toxicity(frame, known)
    assert scores.columns == ["doc_id", "score"]
    got = scores.select("doc_id", "score", toxicity.held_out(toxicity.F.col("doc_id")).alias("held_out")).collect()
    assert len(got) == len(docs + odd) and all(0 <= r.score <= 1 for r in got)
    tested = [(r.score >= toxicity.TOXIC_FROM) == (r.doc_id % 4 == 0) for r in got if r.held_out and r.doc_id < 1500]
    assert len(tested) > 400 and sum(tested) / len(tested) > 0.97
    assert sorted(r.score >= toxicity.TOXIC_FROM for r in got if r.doc_id == 5003) == [False, True]  # each row has its own score
    turned = known.withColumn("toxic", toxicity.F.when(toxicity.held_out(toxicity.F.col("doc_id")), 1 - toxicity.F.col("toxic")).otherwise(toxicity.F.col("toxic")))
    again = {r.doc_id: r.score for r in toxicity.toxicity(frame, turned).collect() if r.doc_id != 5003}
    assert all(math.isclose(again[r.doc_id], r.score, rel_tol=1e-9) for r in got if r.doc_id != 5003)


def test_counts_and_evidence_follow_the_formula(spark):
    rows = [("ab abc", 1), ("abc abd xy", 0), ("abd zz", None), (None, 1)]
    counts = toxicity.word_counts(spark.createDataFrame(rows, "text string, toxic int"))
    got = {r.word: (r.toxic, r.ordinary, r.n) for r in counts.collect()}
    assert got == {"ab": (1, 0, 1), "abc": (1, 1, 2), "abd": (0, 1, 2), "xy": (0, 1, 1), "zz": (0, 0, 1)}

    def chance(of: Counter, own: str, kinds: dict[str, int]) -> float:
        total, seen, shared = sum(of.values()), sum(v > 0 for v in of.values()), kinds[own] / sum(kinds.values())
        return (max(of[own] - 0.75, 0) + 0.75 * seen * shared) / total

    twos = {"ab": 3, "xy": 1, "zz": 1}
    first = chance(Counter(ab=2), "ab", twos) / chance(Counter(ab=2, xy=1), "ab", twos)
    kinds = {"ab": 1, "abc": 1, "abd": 1}
    ratio = {own: first * chance(Counter(ab=1, abc=1), own, kinds) / chance(Counter(abc=1, abd=1), own, kinds) for own in kinds}
    evidence = {r.word: r.evidence for r in toxicity.word_evidence(counts).collect()}
    assert set(evidence) == set(got)
    assert all(math.isclose(evidence[w], max(0, math.log(r) - toxicity.TOLERANCE), abs_tol=1e-9) for w, r in ratio.items())


def test_without_labels_all_scores_are_the_same(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity(docs, none).collect()] == [0.5, 0.5]
    assert toxicity.toxicity(docs.limit(0), none).count() == 0
