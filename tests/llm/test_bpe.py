"""The encoder against the tokenizers library on the same vocabulary, and its decoder."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tideway.llm import bpe

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    """Made-up texts: empty, very long, mixed scripts, controls, special-token strings."""
    rng = random.Random(5)
    letters = "abcdeTHINGS'st 0123\n\t.,!?-_éÉßΣσςİǅ漢字🎉́  \x1c\x1f\x85\x00<|>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    return [None, "", " ", "a" * 5000, "The THE the", "x<|endoftext|>y <|startoftext|>", "don't we'll I'M", "ΟΔΟΣ ΣΣ",
            "word " * 3000, *texts, texts[0]]


def test_ids_and_text_equal_the_library(spark, path):
    texts = odd_texts()
    shared = bpe.share_tokenizer(spark, path)
    rows = (spark.createDataFrame(list(enumerate(texts)), "ids long, text string").repartition(3)
            .select(F.col("ids").alias("n"), bpe.encode(F.col("text"), shared).alias("out"))
            .select("n", "out", bpe.decode(F.col("out"), shared).alias("back")).collect())
    library = tokenizers.Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.n] or "", add_special_tokens=False).ids
        assert list(row.out) == expected, repr(texts[row.n])
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_null_ids_decode_to_empty_text_and_unknown_ids_are_left_out(spark, path):
    shared = bpe.share_tokenizer(spark, path)
    rows = spark.createDataFrame([(1, None), (2, [320, 10**6, 320])], "k int, i array<int>")
    got = {r.k: r.t for r in rows.select("k", bpe.decode(F.col("i"), shared).alias("t")).collect()}
    assert got[1] == "" and got[2].count(" ") == 1
