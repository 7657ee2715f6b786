"""BPE encoding of many texts at a time, for jobs that only need the ids.

The ids are those of :class:`tideway.llm.bpe.WordBPE`. Its work on single words is done on arrays of
all words of a batch: the texts are cut where the class of their characters changes, and each
different word is merged once. For that, all words of as many symbols form one matrix, each of its
rows joins its pair of lowest rank, and the rows go on to the matrix of words one symbol shorter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from tideway.llm.bpe import WordBPE

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BATCH_CHARACTERS = 4 << 20
ROW_BYTES = 256
SPACE, LETTER, NUMBER = 1, 2, 3  # all other characters are of class 0


class BatchBPE(WordBPE):
    """A tokenizer that encodes whole batches; descriptions with other rules for words are followed text by text."""

    def __init__(self, description: str):
        super().__init__(description)
        self.batched = self.words.pattern == WORDS and None not in self.inner and None not in self.last
        if not self.batched:
            return
        first, second = np.array([*self.ranks], np.int64).reshape(-1, 2).T
        self.pairs = pd.Index(first << 32 | second)
        self.results = np.array([self.joined[rank] for rank in self.ranks.values()], np.int32)
        self.inner_ids, self.last_ids = np.array(self.inner, np.int32), np.array(self.last, np.int32)
        every = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))  # surrogates are no characters
        self.classes = np.zeros(len(every), np.uint8)
        for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for found in regex.finditer(pattern, every):
                self.classes[found.start(): found.end()] = kind

    def cut(self, text: str) -> tuple[pa.Array, np.ndarray]:
        """The words of a text that the vocabulary's normalisation has passed, and where each starts."""
        points = np.frombuffer((text + "  ").encode("utf-32-le"), np.uint32)
        kinds = self.classes[points]
        first = kinds == NUMBER
        first[1:] |= kinds[1:] != kinds[:-1]
        first[0] = True
        first &= kinds != SPACE
        short = np.flatnonzero(first & (points == ord("'")))
        one, two = points[short + 1], points[np.minimum(short + 2, len(points) - 1)]
        size = np.where(np.isin(one, [*map(ord, "stmd")]), 2, 0)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b))] = 3
        short, size = short[size > 0], size[size > 0]
        first[short + 1] = False
        first[short + size] = kinds[short + size] != SPACE
        starts = np.flatnonzero(first)
        data, inside = np.frombuffer((text + "  ").encode(), np.uint8), kinds != SPACE
        if len(data) == len(points):
            ends = np.cumsum(inside, dtype=np.int32)
            data = data[inside]
        else:
            widths = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
            ends = np.cumsum(widths * inside, dtype=np.int32)
            data = data[np.repeat(inside, widths)]
        offsets = np.zeros(len(starts) + 1, np.int32)
        offsets[1:-1] = ends[starts[1:] - 1]
        offsets[-1] = len(data)
        return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)), starts

    def pair_ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; the greatest number where they do not merge."""
        return self.pairs.get_indexer((first.astype(np.int64) << 32 | second).ravel()).astype(np.int32).view(np.uint32).reshape(first.shape)

    def merge_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and where each word's begin.

        In each word the adjacent pair of lowest rank is joined, leftmost first, until none is left.
        """
        offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1].astype(np.int64)
        letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        symbols = self.inner_ids[letters]
        symbols[offsets[1:] - 1] = self.last_ids[letters[offsets[1:] - 1]]
        sizes = np.diff(offsets)
        # A row is copied for each of its pairs, so very long words are merged by themselves.
        done = [(np.array([k]), np.frombuffer(self.merge(words[k].as_py()), np.int32)[None]) for k in np.flatnonzero(sizes > ROW_BYTES).tolist()]
        by_size = np.argsort(sizes, kind="stable")
        longest = min(ROW_BYTES, sizes.max(initial=1))
        limits = np.searchsorted(sizes[by_size], np.arange(longest + 2))
        owners, rows, ranks = np.empty(0, np.int64), np.empty((0, longest), np.int32), np.empty((0, longest - 1), np.uint32)
        for size in range(longest, 0, -1):
            new = by_size[limits[size]: limits[size + 1]]
            own = symbols[offsets[new][:, None] + np.arange(size)]
            owners, rows = np.concatenate([owners, new]), np.concatenate([rows, own])
            if size == 1:
                done.append((owners, rows))
                break
            ranks = np.concatenate([ranks, self.pair_ranks(own[:, :-1], own[:, 1:])])
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at].view(np.int32)
            ready = least < 0
            done.append((owners[ready], rows[ready]))
            owners, rows, ranks, at, least = (a[~ready] for a in (owners, rows, ranks, at, least))
            each, places = np.arange(len(rows)), np.arange(size)
            rows[each, at] = self.results[least]
            rows = rows[places != at[:, None] + 1].reshape(len(rows), size - 1)
            ranks = ranks[places[:-1] != at[:, None]].reshape(len(rows), size - 2)
            for pair, near in ((at - 1, at > 0), (at, at < size - 2)):  # the joined symbol's pairs to the left and right
                row, k = each[near], pair[near]
                ranks[row, k] = self.pair_ranks(rows[row, k], rows[row, k + 1])
        begins = np.zeros(len(words) + 1, np.int64)
        for owners, rows in done:
            begins[owners + 1] = rows.shape[1]
        begins = np.cumsum(begins)
        ids = np.empty(begins[-1], np.int32)
        for owners, rows in done:
            ids[begins[owners][:, None] + np.arange(rows.shape[1])] = rows
        return ids, begins

    def encode_joined(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of each of some texts without added tokens."""
        plain = [self.normalised(t) for t in texts]
        words, starts = self.cut("\n".join(plain))
        coded = words.dictionary_encode()
        ids, begins = self.merge_all(coded.dictionary)
        codes = coded.indices.to_numpy()
        every = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids)).take(coded.indices).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(np.diff(begins)[codes])])
        limits = ends[np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in plain)]))]
        return (every[a:b] for a, b in zip(limits, limits[1:]))

    def encode_all(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of each text, in order; texts are taken together up to a number of characters."""
        group: list[str] = []
        size = 0
        for text in texts:
            alone = not self.batched or len(text) > BATCH_CHARACTERS or (self.marks and self.marks.search(text))
            if group and (alone or size + len(text) > BATCH_CHARACTERS):
                yield from self.encode_joined(group)
                group, size = [], 0
            if alone:
                yield np.frombuffer(self.encode(text), np.int32)
            else:
                group.append(text)
                size += len(text)
        if group:
            yield from self.encode_joined(group)
