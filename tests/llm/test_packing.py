"""Packing: whole documents, no overlaps or gaps, and few sequences."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest

from tideway.llm import packing


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """Brute force: the least number of bins over all ways to assign the pieces."""
    for k in range(1, len(lengths) + 1):
        for way in itertools.product(range(k), repeat=len(lengths)):
            if all(sum(n for n, b in zip(lengths, way) if b == bin_) <= capacity for bin_ in range(k)):
                return k
    return 0


def test_small_cases_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.integers(1, 11, rng.integers(1, 7))
        bins = list(packing.complete_bins(lengths, 10))
        assert sorted(itertools.chain(*bins)) == sorted(lengths)
        assert all(sum(b) <= 10 for b in bins)
        assert len(bins) == fewest_bins(lengths.tolist(), 10), lengths


def test_many_pieces_waste_almost_nothing():
    lengths = np.random.default_rng(2).integers(1, 2049, 20_000)
    bins, offsets = packing.place(lengths)
    assert np.bincount(bins, lengths).max() <= 2048
    least = max(-(-int(lengths.sum()) // 2048), int((lengths > 1024).sum()))
    assert bins.max() + 1 <= least * 1.005 + 1
    order = np.lexsort((offsets, bins))
    ends = (offsets + lengths)[order]
    starts = offsets[order]
    assert all(starts[1:][bins[order][1:] == bins[order][:-1]] == ends[:-1][bins[order][1:] == bins[order][:-1]])


def test_documents_come_back_whole(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {1: None, 2: "", 3: "a few words", 4: "many words here " * 3000, 5: "a few words"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id int, text string, length string")
    rows = packing.pack_documents(docs).collect()
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 2048))
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start: r.start + r.length].tobytes())
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert packing.pack_documents(docs.limit(0)).count() == 0
