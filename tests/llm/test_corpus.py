"""Stages of the corpus pipeline one after the other, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(words))


def test_a_document_delivered_twice_stays_once_and_whole(spark):
    rng = random.Random(3)
    twice, unnamed, other, same_id = (prose(rng, 120) for _ in range(4))
    rows = [(1, twice), (1, twice), (2, other), (None, unnamed), (None, unnamed), (None, other), (2, same_id), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.cut_repeats(spark, corpus_pipeline.keep_one_of_each_group(spark, docs, ""), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, twice), (2, other), (None, unnamed), (2, same_id), (3, None), (4, "")], key=str)


def test_a_passage_of_51_words_goes_from_all_its_documents(spark):
    rng = random.Random(5)
    short = " ".join("".join(rng.choice("abcdefghij") for _ in range(3)) for _ in range(51))
    own = [prose(rng, 80) for _ in range(8)]
    texts = [f"{own[k]}. {passage} {own[k + 1].upper()}" for k, passage in zip(range(0, 8, 2), [short, short, *[prose(rng, 51)] * 2])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    for k in range(4):
        assert left[k].startswith(own[2 * k]) and left[k].endswith(own[2 * k + 1].upper()[1:])
        assert len(left[k]) <= len(own[2 * k]) + len(own[2 * k + 1]) + 3
