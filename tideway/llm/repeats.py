"""Removes long passages that occur more than once anywhere in a corpus.

A suffix array of every byte would be many times the corpus, so suffixes are sampled by content:
each window of ``LENGTH`` bytes belongs to the place inside it whose next bytes have the least
hash (its anchor). Equal windows have equal anchors, wherever they stand, so every repeat of that
length is found among the suffixes at equal anchors.

1. Anchors are counted by hash range. Most occur once and end there. Where all the text around an
   anchor (the span of its windows) occurs twice, all its windows are repeats.
2. The other suffixes that share an anchor form an enhanced suffix array: sorted, with the lengths
   of their common prefixes. A stack scan lists its common-prefix intervals, and inside each the
   texts to the left are compared in the same way: what can be extended neither way is a maximal
   repeat, reported with all its occurrences.
3. Anchors with very many different surroundings are split by content: windows with the anchor at about
   the same place have most of their bytes (a core) in common, and only texts with equal cores meet in
   an array. Where still very many meet (near copies), their windows are matched by hash instead.

Defined results: a null or empty text has no bytes and loses none; repeated rows count as repeats
of each other; texts shorter than the length are left as they are; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm import rolling
from tideway.llm.batches import give_back_memory, small_batches
from tideway.session import new_run_dir

LENGTH = 400
GRAM = 48
SEGMENT_BYTES = 1 << 20
RANGE_CHARACTERS = 4 << 20
ARRAY_ROWS = 200
BUCKET_ROWS = 2000
CORES = 4

ALONE, REPEATED, SAMPLE = 1, 2, 3  # a span that occurs once; one of several; the one that stands for them


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value in every stretch of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1: len(values)])


def anchors(text: bytes, length: int = LENGTH) -> np.ndarray:
    """The anchors of all windows: columns gram hash, span hash, first and last + 1 window, place."""
    found = []
    for base in range(0, max(1, len(text) - length + 1), SEGMENT_BYTES):
        data = np.frombuffer(text, np.uint8)[base: base + SEGMENT_BYTES + length - 1]
        if len(data) < length:
            continue
        sums = rolling.running(data)
        grams = rolling.windows(sums, GRAM)
        low = np.uint64(0xFFFFFF)  # the place decides between equal hashes: the first one wins
        places = (sliding_least(grams & ~low | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.r_[first[1:], len(places)]
        spans = rolling.spans(sums, first, last + length - 1)
        found.append(np.column_stack([grams[places[first]].view(np.int64), spans.view(np.int64), first + base, last + base, places[first] + base]))
    return np.concatenate(found) if found else np.empty((0, 5), np.int64)


def encoded(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode() for t in texts]


def anchor_states(rows: DataFrame, ranges: int, length: int) -> DataFrame:
    """For each ``row`` with repeated anchors: their numbers, states and whether they are crowded, packed."""
    bits = (ranges - 1).bit_length()

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            own = [anchors(t, length)[:, :2] for t in encoded(batch["text"])]
            counts = [len(a) for a in own]
            keys = np.concatenate([*own, np.empty((0, 2), np.int64)])
            numbers = np.concatenate([*(np.arange(n, dtype=np.int32) for n in counts), np.empty(0, np.int32)])
            owners = np.repeat(batch["row"].to_numpy(np.int64), counts)
            parts = (keys[:, 0].view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
            order = np.argsort(parts, kind="stable")
            packed = [(int(parts[p[0]]), keys[p].tobytes(), owners[p].tobytes(), numbers[p].tobytes())
                      for p in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1) if len(p)]
            yield pd.DataFrame(packed, columns=["part", "keys", "owners", "numbers"]).assign(batch=made)
            made += 1
        give_back_memory()

    def judged(group: pd.DataFrame) -> pd.DataFrame:
        give_back_memory()
        group = group.sort_values("batch")
        keys = np.frombuffer(b"".join(group["keys"]), np.int64).reshape(-1, 2)
        owners, numbers = np.frombuffer(b"".join(group["owners"]), np.int64), np.frombuffer(b"".join(group["numbers"]), np.int32)
        batches = np.repeat(group["batch"].to_numpy(), [len(o) // 8 for o in group["owners"]])
        order = np.lexsort((numbers, owners, keys[:, 1], keys[:, 0]))
        gram, span = keys[order].T
        new_gram = np.diff(gram, prepend=gram[0] - 1 if len(gram) else 0) != 0
        new_span = new_gram | (np.diff(span, prepend=0) != 0)
        each_gram, each_span = np.cumsum(new_gram) - 1, np.cumsum(new_span) - 1
        copies = np.bincount(each_span)[each_span]
        kinds = np.bincount(each_gram, new_span).astype(np.int64)[each_gram]  # different spans at the anchor
        state = np.where(copies == 1, np.where(kinds > 1, ALONE, 0), np.where(new_span & (kinds > 1), SAMPLE, REPEATED)).astype(np.int8)
        crowded = kinds > ARRAY_ROWS
        kept = np.flatnonzero(state)
        kept = kept[np.argsort(batches[order[kept]], kind="stable")]
        at = order[kept]
        rows = [(int(batches[at[p[0]]]), owners[at[p]].tobytes(), numbers[at[p]].tobytes(), state[kept[p]].tobytes(), crowded[kept[p]].tobytes())
                for p in np.split(np.arange(len(kept)), np.flatnonzero(np.diff(batches[at])) + 1) if len(p)]
        return pd.DataFrame(rows, columns=["batch", "owners", "numbers", "states", "crowded"])

    def gathered(group: pd.DataFrame) -> pd.DataFrame:
        owners, numbers, states, crowded = (np.frombuffer(b"".join(group[c]), k) for c, k in (
            ("owners", np.int64), ("numbers", np.int32), ("states", np.int8), ("crowded", np.bool_)))
        order = np.lexsort((numbers, owners))
        return pd.DataFrame([(int(owners[p[0]]), numbers[p].tobytes(), states[p].tobytes(), crowded[p].tobytes())
                             for p in np.split(order, np.flatnonzero(np.diff(owners[order])) + 1)], columns=["row", "numbers", "states", "crowded"])

    return (rows.mapInPandas(dealt, "part long, keys binary, owners binary, numbers binary, batch long")
            .groupBy("part").applyInPandas(judged, "batch long, owners binary, numbers binary, states binary, crowded binary")
            .groupBy("batch").applyInPandas(gathered, "row long, numbers binary, states binary, crowded binary"))


def prefix_intervals(strings: Sequence[bytes]) -> tuple[list[int], list[int], list[tuple[int, int, int]]]:
    """Sorted order of the strings, common prefix lengths of neighbours, and the intervals.

    An interval (first, last, depth) is a largest stretch of the order whose strings share ``depth``
    bytes: a node of the tree that the order stands for. Inner intervals come first.
    """
    order = sorted(range(len(strings)), key=strings.__getitem__)
    width = max(map(len, strings))
    numbers = [int.from_bytes(strings[k].ljust(width, b"\0")) for k in order]
    common = [0] + [min(width - ((a ^ b).bit_length() + 7) // 8, len(strings[i]), len(strings[j]))
                    for a, b, i, j in zip(numbers, numbers[1:], order, order[1:])]
    intervals: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []  # (depth, first) of the intervals not yet ended
    for place in range(1, len(order) + 1):
        depth, first = (common[place] if place < len(order) else -1), place - 1
        while stack and stack[-1][0] > depth:
            inner, first = stack.pop()
            intervals.append((first, place - 1, inner))
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))
    return order, common, intervals


def maximal_repeats(texts: Sequence[bytes], places: Sequence[int], length: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Repeats of ``length`` bytes or more over the given place of each text that no extension to
    either side keeps whole: their length and all occurrences as (text, start)."""
    lefts = [t[:p][::-1] for t, p in zip(texts, places)]
    order, common, intervals = prefix_intervals([t[p:] for t, p in zip(texts, places)])
    rank = {member: k for k, member in enumerate(order)}
    longest = max(map(len, lefts))
    for first, last, depth in intervals:
        if depth + longest < length:
            continue
        members = order[first: last + 1]
        inner, _, extensions = prefix_intervals([lefts[m] for m in members])
        for a, b, left in extensions:
            if left + depth < length:
                continue
            found = [members[k] for k in inner[a: b + 1]]
            ranks = [rank[m] for m in found]
            if min(common[min(ranks) + 1: max(ranks) + 1]) == depth:  # else all of them extend to the right
                yield left + depth, [(m, places[m] - left) for m in found]


def merged(ranges: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Ranges (row, first, last) with those of a row that overlap or touch made one."""
    out: list[tuple[int, int, int]] = []
    for row, first, last in sorted(ranges):
        if out and out[-1][0] == row and first <= out[-1][2]:
            out[-1] = (row, out[-1][1], max(last, out[-1][2]))
        else:
            out.append((row, first, last))
    return out


def core_contexts(text: bytes, first: int, last: int, place: int, length: int) -> Iterator[tuple[int, int, int]]:
    """An anchor's windows dealt by how far they reach to its left: first and last + 1 window, and their core.

    The core is a checksum of the bytes that all such windows have, so equal windows have equal cores.
    """
    edges = [(length - GRAM + 1) * k // CORES for k in range(CORES + 1)]
    for near, far in zip(edges, edges[1:]):
        a, b = max(first, place - far + 1), min(last, place - near + 1)
        if a < b:
            yield a, b, 1 + zlib.crc32(text[place - near: place - far + 1 + length])


def equal_windows(texts: Sequence[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Runs (text, first, last + 1) of windows that occur more than once among the texts."""
    hashes = [rolling.windows(rolling.running(np.frombuffer(t, np.uint8)), length) for t in texts]
    sizes = [len(h) for h in hashes]
    order = np.argsort(every := np.concatenate(hashes), kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    at = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    owner = np.repeat(np.arange(len(texts)), sizes)[at]
    place = at - (np.cumsum(sizes) - sizes)[owner]
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner) != 0)) + 1
    if len(at):
        firsts, lasts = np.r_[0, cuts], np.r_[cuts, len(at)] - 1
        yield from zip(owner[firsts].tolist(), place[firsts].tolist(), (place[lasts] + 1).tolist())


def repeated_windows(contexts: DataFrame, length: int) -> DataFrame:
    """``row, first, last``: windows (by start) of the contexts that repeat, found by suffix arrays."""

    def scanned(group: pd.DataFrame) -> pd.DataFrame:
        """All suffix arrays of one bucket, one after the other."""
        give_back_memory()
        group = group.sort_values(["gram", "array"])
        key = group[["gram", "array"]].to_numpy(np.int64)
        cuts = [0, *np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1, len(group)]
        rows, starts, places, texts = (group[c].tolist() for c in ("row", "first", "place", "context"))
        found: list[tuple[int, int, int]] = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > ARRAY_ROWS:
                found += [(rows[a + m], starts[a + m] + first, starts[a + m] + last) for m, first, last in equal_windows(texts[a:b], length)]
            elif b - a > 1:
                own_ranges: set[tuple[int, int, int]] = set()
                for size, members in maximal_repeats(texts[a:b], places[a:b], length):
                    own_ranges.update((rows[a + m], starts[a + m] + at, starts[a + m] + at + size - length + 1) for m, at in members)
                found += merged(own_ranges)  # near copies have many repeats in common, but few separate ranges
        return pd.DataFrame(merged(found), columns=["row", "first", "last"])

    buckets = max(1, contexts.count() // BUCKET_ROWS)
    contexts = contexts.withColumn("bucket", F.pmod(F.xxhash64("gram", "array"), F.lit(buckets)))
    return contexts.groupBy("bucket").applyInPandas(scanned, "row long, first long, last long")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay).

    Every byte covered by a string of ``length`` bytes that also starts elsewhere is removed.
    """
    spark = docs.sparkSession
    small_batches(spark)
    clashing = [c for c in docs.columns if c in ("n_bytes", "n_removed", "n_spans", "kept", "row")]
    docs = docs.drop(*clashing).withColumn("row", F.xxhash64("doc_id", "text"))
    rows = docs.select("row", "text")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    states = anchor_states(rows, max(1, characters * LENGTH // length // RANGE_CHARACTERS), length)  # short repeats have more anchors
    schema = "row long, first long, last long, gram long, array long, place int, context binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs of windows whose spans occur again, and the text around the other repeated anchors."""
        for batch in batches:
            out = []
            for row, text, *packed in zip(batch["row"], encoded(batch["text"]), batch["numbers"], batch["states"], batch["crowded"]):
                number, state, crowded = (np.frombuffer(x, k) for x, k in zip(packed, (np.int32, np.int8, np.bool_)))
                gram, _, first, last, place = anchors(text, length)[number].T
                whole = np.flatnonzero(state != ALONE)
                out += [(row, first[run[0]], last[run[-1]], None, None, None, None)
                        for run in np.split(whole, np.flatnonzero(first[whole][1:] != last[whole][:-1]) + 1) if len(run)]
                for k in np.flatnonzero(state != REPEATED):
                    parts = core_contexts(text, first[k], last[k], place[k], length) if crowded[k] else [(first[k], last[k], 0)]
                    out += [(row, a, b, gram[k], array, place[k] - a, text[a: b + length - 1]) for a, b, array in parts]
            yield pd.DataFrame(out, columns=names).astype({c: "Int64" for c in names[:-1]})

    table = new_run_dir(spark, "repeated-anchors")
    rows.join(states, "row").mapInPandas(opened, schema).write.parquet(table)
    found = spark.read.schema(schema).parquet(table)
    covered = found.where("context is null").select("row", "first", "last").union(
        repeated_windows(found.where("context is not null"), length))
    covered = covered.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("covered"))

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pa.Array, covered: pa.Array) -> pa.Array:
        out = []
        for text, windows in zip(texts, covered):
            data, steps = np.frombuffer((text.as_py() or "").encode(), np.uint8), np.zeros(0, np.int64)
            if windows.is_valid:
                steps = np.zeros(len(data) + 1, np.int64)
                firsts, lasts = (np.array([w[c] for w in windows.as_py()]) for c in ("first", "last"))
                np.add.at(steps, firsts, 1)
                np.add.at(steps, lasts + length - 1, -1)
            gone = np.cumsum(steps)[:-1] > 0 if len(steps) else np.zeros(len(data), bool)
            out.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()),
                        "kept": data[~gone].tobytes()})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return docs.join(covered, "row", "left").withColumn("cut", cut("text", "covered")).select("*", "cut.*").drop("row", "covered", "cut")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes that repeats of 400 bytes cover, and the rest: its digest, and as text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                                        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))
