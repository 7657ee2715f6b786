"""BPE encoding and decoding for vocabularies with word ends, as Arrow column functions.

``encode`` turns a text column into token ids and ``decode`` turns ids back into text. A word is
merged with a priority queue of merge ranks over a doubly linked list of symbols: each merge
relinks its neighbours and queues their new pairs, and queue entries whose symbols have changed
since are skipped. Words repeat, so every worker keeps the ids of the words it has seen lately
(two generations of a bounded number of words).

Defined results: a null text counts as empty and gives an empty id list; null ids decode to an
empty text; ids outside the vocabulary are left out of the decoded text. Rows are independent, so
repeated rows, ties and other columns (whatever their names) pass through unchanged.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from array import array
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.llm.batches import small_batches

CACHED_WORDS = 200_000
CACHED_WORD_LENGTH = 64
MARKS = ".,;:!?)"
SPACES = regex.compile(r"\s+")
CONTROLS = regex.compile("[\x1c-\x1f]")  # white space to str.split, but not to the vocabulary's pattern


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBPE(dict):
    """A tokenizer read from its JSON description; as a dict it maps the words seen lately to their ids.

    Ids are kept as packed 32-bit integers, so that a text's ids are its words' joined.
    """

    def __init__(self, description: str):
        super().__init__()
        spec = json.loads(description)
        model = spec["model"]
        self.vocabulary: dict[str, int] = dict(model["vocab"])
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.ranks = {(self.vocabulary[a], self.vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [self.vocabulary[a + b] for a, b in pairs]
        self.older: dict[str, bytes] = {}
        letters = byte_letters()
        self.inner = [self.vocabulary.get(x) for x in letters]
        self.last = [self.vocabulary.get(x + self.end) for x in letters]
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.names = [""] * (1 + max([*self.vocabulary.values(), *self.added.values()]))
        for name, i in [*self.vocabulary.items(), *self.added.items()]:
            self.names[i] = name

    def __missing__(self, word: str) -> bytes:
        """Ids of a piece of text without white space: of its words, one after the other."""
        bare = word.rstrip(MARKS)
        if bare != word and bare[-1:].isalpha():  # marks at the end are words of their own, not kept with every word
            return self[bare] + self[word[len(bare):]]
        ids = self.older.get(word)
        if ids is None:
            plain = word.isascii() and word.isalpha()
            words = [word] if plain else self.words.findall(word)
            ids = self.merge(word) if words == [word] else b"".join(map(self.__getitem__, words))
        if len(word) <= CACHED_WORD_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def merge(self, word: str) -> bytes:
        """Ids of one word: repeatedly join the adjacent pair of lowest rank, leftmost first."""
        data = word.encode()
        symbols = [*map(self.inner.__getitem__, data)]
        symbols[-1] = self.last[data[-1]]
        n = len(symbols)
        ranks = self.ranks
        # The rank at which each symbol merges with the next one. A queue entry is one number: a rank,
        # then the place of its left symbol. It is stale once that symbol's rank is another.
        due = [*map(ranks.get, zip(symbols, symbols[1:])), None]
        queue = [rank << 32 | i for i, rank in enumerate(due) if rank is not None]
        heapify(queue)
        before, after = list(range(-1, n)), list(range(1, n + 1))
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            if due[i] != rank:
                continue
            j = after[i]
            joined = symbols[i] = self.joined[rank]
            symbols[j] = due[j] = due[i] = None
            after[i] = k = after[j]
            before[k] = i
            if k < n and (new := ranks.get((joined, symbols[k]))) is not None:
                due[i] = new
                heappush(queue, new << 32 | i)
            h = before[i]
            if h >= 0:
                due[h] = new = ranks.get((symbols[h], joined))
                if new is not None:
                    heappush(queue, new << 32 | h)
        return array("i", [s for s in symbols if s is not None]).tobytes()

    def normalised(self, text: str) -> str:
        """A text without added tokens as the vocabulary reads it."""
        # Letters are lowered one by one, so a capital sigma never becomes a final one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, text: str) -> array:
        """Ids of a whole text; the added tokens' own strings in it become their ids."""
        ids = array("i")
        for k, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if k % 2:
                ids.append(self.added[part])
            elif part:
                plain = self.normalised(part)
                pieces = SPACES.split(plain) if CONTROLS.search(plain) else plain.split()
                ids.frombytes(b"".join(map(self.__getitem__, pieces)))
        return ids


@functools.lru_cache(maxsize=4)
def load(description: str) -> WordBPE:
    """The tokenizer of a description, built once in each Python process."""
    return WordBPE(description)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's JSON file on the driver and share it (a few MB, whatever the data)."""
    small_batches(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, tokenizer: Broadcast) -> Column:
    """Token ids of a text column."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids_of(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer.value)
        ids, ends = array("i"), array("i", [0])
        for text in texts:
            ids.extend(bpe.encode(text.as_py() or ""))
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    return ids_of(text)


def decode(ids: Column, tokenizer: Broadcast) -> Column:
    """Text of an id column: the vocabulary's strings, with a space between tokens."""

    @F.arrow_udf(T.StringType())
    def text_of(lists: pa.Array) -> pa.Array:
        names = pa.array(load(tokenizer.value).names)
        flat = lists.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(names)))
        strings = names.take(pc.if_else(known, flat, None))
        ends = pa.concat_arrays([pa.array([0], pa.int32()), pc.cast(
            pc.cumulative_sum(pc.fill_null(pc.list_value_length(lists), 0)), pa.int32())])
        if strings.null_count:
            return pa.array([" ".join(s for s in strings[a:b].to_pylist() if s is not None)
                             for a, b in zip(ends[:-1].to_pylist(), ends[1:].to_pylist())], pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(ends, strings), " ")

    return text_of(ids)


def bpe_round_trip(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and decoded text.

    A null text counts as empty. Repeated documents give repeated rows.
    """
    tokenizer = share_tokenizer(spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", encode(F.col("text"), tokenizer).alias("ids"))
    return encoded.select("doc_id", "ids", decode(F.col("ids"), tokenizer).alias("decoded")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
