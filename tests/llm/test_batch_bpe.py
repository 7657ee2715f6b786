"""Batches of texts get the ids that each text gets by itself."""

from __future__ import annotations

import os
import random

import pytest

from tideway.llm import batch_bpe

LETTERS = "abcxyzstmdrevl''''  \t\n\x1c\x1f,.!?09½²éßΣσİıǅ中文한각　😀👍🏽ेﬁⅣ_-<|>"


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return batch_bpe.BatchBPE(file.read())


def test_batches_equal_single_texts(tokenizer, monkeypatch):
    rng = random.Random(5)
    texts = ["", "  ", "'", "'s", "it's 'tis y'all'll", "a" * 5000 + " b", "x<|endoftext|>y <|ENDOFTEXT|>"]
    texts += ["".join(rng.choices(LETTERS, k=rng.randrange(60))) for _ in range(3000)]  # made up: odd letters in any order
    monkeypatch.setattr(batch_bpe, "BATCH_CHARACTERS", 4000)
    assert [ids.tolist() for ids in tokenizer.encode_all(texts)] == [tokenizer.encode(t).tolist() for t in texts]


def test_each_different_word_is_merged_once(tokenizer, monkeypatch):
    """New words are not merged one by one, which took most of the time of encoding."""
    monkeypatch.setattr(tokenizer, "merge", lambda word: pytest.fail(f"{word} was merged by itself"))
    seen = []
    merge_all = tokenizer.merge_all
    monkeypatch.setattr(tokenizer, "merge_all", lambda words: seen.append(words.to_pylist()) or merge_all(words))
    assert len([*tokenizer.encode_all(["some words, some", "", "words"])]) == 3
    assert seen == [["some", "words", ","]]
