"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised, closed with an end token and cut only where they exceed a sequence. The
pieces are dealt at random into groups of bounded size, and each group is packed by bin
completion: take the largest piece left, then search for the set of smaller pieces that wastes
least of what remains. The search is a branch and bound: best fit gives the first incumbent,
fillings that leave room for another piece are dominated and never listed, and a branch ends once
it cannot waste less than the incumbent. Only piece lengths matter to it, so equal lengths are
handled together.

Defined results: a null or empty text is a single end token; repeated rows are packed each; an
empty table gives no pieces. Other columns of the input take no part.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.llm.batch_bpe import BatchBPE
from tideway.llm.batches import give_back_memory
from tideway.llm.bpe import share_tokenizer
from tideway.session import new_run_dir

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
GROUP_PIECES = 16_384
SEARCH_STEPS = 400

PIECES = T.ArrayType(T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                                   T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]))
ARROW_PIECES = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


@functools.lru_cache(maxsize=4)
def load(description: str) -> BatchBPE:
    """The tokenizer of a description, built once in each Python process."""
    tokenizer = BatchBPE(description)
    give_back_memory()
    return tokenizer


def token_pieces(text: Column, tokenizer: Broadcast, capacity: int = SEQUENCE_TOKENS) -> Column:
    """The pieces of a text: number, start and length in tokens, and a checksum of the ids."""

    @F.arrow_udf(PIECES)
    def pieces_of(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer.value)
        rows, ends = [], [0]
        for ids in bpe.encode_all([text.as_py() or "" for text in texts]):
            data = np.append(ids, np.int32(END_TOKEN)).astype("<u4")
            rows += [(k, at, len(part := data[at: at + capacity]), zlib.crc32(part.tobytes()))
                     for k, at in enumerate(range(0, len(data), capacity))]
            ends.append(len(rows))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_PIECES)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(ARROW_PIECES)))

    return pieces_of(text)


def complete_bins(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Iterator[list[int]]:
    """Packs lengths (1 to ``capacity``) into bins; yields the lengths in each, the largest first."""
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    present = sum(1 << n for n, count in enumerate(left) if count)  # bit n: some piece of length n is left

    def take(n: int) -> None:
        nonlocal present
        left[n] -= 1
        if not left[n]:
            present ^= 1 << n

    def put_back(n: int) -> None:
        nonlocal present
        if not left[n]:
            present ^= 1 << n
        left[n] += 1

    def largest(most: int) -> int:
        """The largest length left up to ``most``, or 0."""
        return max((present & ((2 << most) - 1)).bit_length() - 1, 0)

    def filling(room: int) -> list[int]:
        """The filling of ``room`` that wastes least, among those that no other piece fits beside."""
        best: list[int] = []
        waste, steps = room, SEARCH_STEPS

        def search(room: int, most: int, chosen: list[int]) -> None:
            nonlocal best, waste, steps
            size = largest(min(room, most))
            if not size and room < waste:
                best, waste = chosen[:], room
            while size and waste and steps > 0:
                steps -= 1
                take(size)
                rest = room - size
                if rest and rest <= size and left[rest]:  # one piece is just the rest: nothing wasted
                    best, waste = [*chosen, size, rest], 0
                else:
                    search(rest, size, [*chosen, size])
                put_back(size)
                size = largest(size - 1)

        search(room, room, [])
        return best

    while size := largest(capacity):
        take(size)
        bin_ = [size, *filling(capacity - size)]
        for other in bin_[1:]:
            take(other)
        yield bin_


def place(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, packed by :func:`complete_bins`."""
    bins, offsets, sizes = [], [], []
    for k, bin_ in enumerate(complete_bins(lengths, capacity)):
        at = 0
        for size in bin_:
            bins.append(k)
            offsets.append(at)
            sizes.append(size)
            at += size
    found, wanted = np.argsort(sizes, kind="stable"), np.argsort(lengths, kind="stable")
    bin_of, offset_of = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bin_of[wanted], offset_of[wanted] = np.array(bins, np.int64)[found], np.array(offsets, np.int64)[found]
    return bin_of, offset_of


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a table with a ``length`` column.

    The table is read twice (once to count it), so it should be a written one.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = place(group["length"].to_numpy(), capacity)
        return group.drop(columns="_group").assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    return pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("_group").applyInPandas(packed, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    spark = docs.sparkSession
    tokenizer = share_tokenizer(spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    table = new_run_dir(spark, "pieces")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), token_pieces(F.col("text"), tokenizer).alias("pieces"))
     .select("doc_id", F.inline("pieces")).write.parquet(table))
    return pack(spark.read.parquet(table))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
