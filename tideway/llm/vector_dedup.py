"""Near-duplicate vectors by sorted projection passes.

Each pass orders all vectors by a string of random hashes, so that close vectors tend to stand
close together, and compares every vector exactly with its neighbours inside a window. Passes use
other hashes each; links found in any of them are united. The number of passes follows from the
table's size, the window and the chance, allowed for a pair just at the threshold, of being missed
in all passes. A sorted partition compares its own rows; the rows at its ends also meet those of
the next partition in a second step.

Where many vectors lie close without being linked, a window spans too little. So every pass also
measures, for each vector, the chance that a partner at the threshold stood in its window. Vectors
for which all passes together may still miss one go through further passes among themselves, and
when that no longer thins them out, they are compared with each other exactly.

A window cannot hold a large group of close vectors, so links are counted afterwards inside each
united group, in chunks that meet pairwise; pairs themselves are never listed.

Defined results: vectors that are null, zero or hold null or non-finite components link with
nothing and are their own group; equal vectors link; an empty table gives no rows. Ids must be unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.components import components
from tideway.llm.vectors import comparable_vectors, matrix, sign_codes
from tideway.session import new_run_dir

THRESHOLD = 0.95
WINDOW = 256
MISSED = 1e-5
PARTITION_ROWS = 65_536
CHUNK_ROWS = 100
BLOCK_ROWS = 2048

FOUND = "a long, b long, seam long, pass int, code long, vec_id long, met double, embedding array<double>"


def passes_needed(rows: int, threshold: float = THRESHOLD) -> int:
    """Passes until a pair at the threshold has missed every window with a chance below MISSED."""
    bits = math.log2(max(2.0, rows / WINDOW))
    met = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - met)) if met < 1 else 1


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def block_links(ids: np.ndarray, vectors: np.ndarray, threshold: float) -> pd.DataFrame:
    """Links that join what is connected in a block: each linked row with the first row of its group."""
    close = vectors @ vectors.T >= threshold
    np.fill_diagonal(close, True)
    group = np.arange(len(close))
    linked = np.flatnonzero(close.sum(axis=1) > 1)
    close = close[np.ix_(linked, linked)]
    while len(linked):
        least = np.where(close, group[linked], len(group)).min(axis=1)
        if (least == group[linked]).all():
            break
        group[linked] = least
    moved = linked[group[linked] != linked]
    return pd.DataFrame({"a": ids[group[moved]], "b": ids[moved]})


def window_links(ids: np.ndarray, vectors: np.ndarray, threshold: float) -> Iterator[pd.DataFrame]:
    """Links that join what the windows connect."""
    for at in range(0, max(1, len(ids) - WINDOW), WINDOW):
        own = slice(at, at + 2 * WINDOW)
        yield block_links(ids[own], vectors[own], threshold)


def chance_met(passes: np.ndarray, codes: np.ndarray, threshold: float) -> np.ndarray:
    """For each row of a sorted partition, the least chance that its window holds a partner at the threshold.

    A partner whose code parts from the row's after more bits than the code of the row at the
    window's end does stands before that end. The partition's ends count as crowded.
    """
    same = 1 - math.acos(threshold) / math.pi
    rows, bits = np.arange(len(codes)), np.arange(64)
    codes = codes.view(np.uint64) ^ np.uint64(1 << 63)
    shared = []
    for step in (WINDOW, -WINDOW):
        end = np.clip(rows + step, 0, len(rows) - 1)
        length = 64 - np.frexp((codes ^ codes[end]).astype(np.float64))[1]
        shared.append(np.where(passes == passes[end], length, -1))  # else the window reaches the end of the pass
    met = np.full(len(rows), same ** 64)
    for bit in bits:
        before = (codes >> np.uint64(63 - bit)) & np.uint64(1) == 1  # the partner's bit is 0 then
        met += same ** bit * (1 - same) * (bit > np.where(before, shared[1], shared[0]))
    return np.minimum(met, 1 - 1e-9)


def all_links(vectors: DataFrame, rows: int, threshold: float) -> DataFrame:
    """Links ``a, b`` by comparing all vectors, in blocks that meet pairwise."""
    blocks = -(-rows // BLOCK_ROWS)
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    met = vectors.select("vec_id", "embedding", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    return met.groupBy(F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")).applyInPandas(
        lambda g: block_links(g["vec_id"].to_numpy(), unit(matrix(g["embedding"])), threshold), "a long, b long")


def near_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect all close vectors, but for a chance below MISSED for each pair."""
    rows, first = vectors.count(), 1000
    links, left = sorted_pass_links(vectors, rows, threshold, first)
    while crowded := left.count():
        vectors = vectors.join(left, "vec_id", "left_semi")
        passes = passes_needed(crowded, threshold)
        if crowded <= 2 * WINDOW * passes or 4 * crowded > 3 * rows:
            return links.union(all_links(vectors, crowded, threshold))
        rows, first = crowded, first + 1000
        more, left = sorted_pass_links(vectors, rows, threshold, first)
        links = links.union(more)
    return links


def sorted_pass_links(vectors: DataFrame, rows: int, threshold: float, first: int) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` found by all passes over the vectors, and the ``vec_id`` of those that may lack some.

    ``first`` is the seed of the first pass.
    """
    spark = vectors.sparkSession
    passes = passes_needed(rows, threshold) + 2  # so that chance alone leaves few vectors over
    partitions = -(-rows * passes // PARTITION_ROWS) + 1

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = matrix(batch["embedding"])
                for k in range(passes):
                    codes = (sign_codes(own, first + k) ^ np.uint64(1 << 63)).view(np.int64)  # signed, in the same order
                    yield batch.assign(**{"pass": np.int32(k), "code": codes})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        held, order = None, []
        for batch in batches:
            if batch.empty:
                continue
            if held is None:
                yield batch[:WINDOW].assign(seam=part)
            order.append(batch[["vec_id", "pass", "code"]])
            rows = batch if held is None else pd.concat([held, batch])
            yield from window_links(rows["vec_id"].to_numpy(), unit(matrix(rows["embedding"])), threshold)
            held = rows[-WINDOW:]
        if held is not None:
            yield held.assign(seam=part + 1)
            order = pd.concat(order)
            met = chance_met(order["pass"].to_numpy(), order["code"].to_numpy(), threshold)
            yield pd.DataFrame({"vec_id": order["vec_id"], "met": -np.log1p(-met)})

    def seamed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["pass", "code"])
        return pd.concat(window_links(group["vec_id"].to_numpy(), unit(matrix(group["embedding"])), threshold))

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in compared(batches):  # links lack the columns of seam rows, and the other way round
            found = found if "embedding" in found else found.assign(embedding=None)
            names = [c.split()[0] for c in FOUND.split(", ")]
            yield found.reindex(columns=names).astype({c: "Int64" for c in names[:-2]})

    table = new_run_dir(spark, "sorted-passes")
    (vectors.mapInPandas(coded, "vec_id long, embedding array<double>, pass int, code long")
     .repartitionByRange(partitions, "pass", "code", "vec_id").sortWithinPartitions("pass", "code", "vec_id")
     .mapInPandas(complete, FOUND).write.parquet(table))
    found = spark.read.schema(FOUND).parquet(table)
    seams = found.where("seam is not null").select("seam", "pass", "code", "vec_id", "embedding")
    links = found.where("a is not null").select("a", "b").union(seams.groupBy("seam").applyInPandas(seamed, "a long, b long"))
    left = found.where("met is not null").groupBy("vec_id").agg(F.sum("met").alias("met")).where(F.col("met") < -math.log(MISSED))
    return links, left.select("vec_id")


def link_counts(grouped: DataFrame, threshold: float) -> DataFrame:
    """``vec_id`` and ``n_links`` of vectors with a ``component_id``, compared within their group."""
    sizes = grouped.groupBy("component_id").agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks"))
    chunks = (grouped.join(sizes, "component_id")
              .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")))
              # One key for both, so that the chunks of a large group go to different tasks.
              .groupBy(F.xxhash64("component_id", "chunk").alias("part"))
              .agg(*[F.first(c).alias(c) for c in ("component_id", "chunks", "chunk")],
                   F.collect_list("vec_id").alias("ids"), F.collect_list("embedding").alias("vectors")))
    table = new_run_dir(grouped.sparkSession, "vector-chunks")
    chunks.write.parquet(table)
    chunks = grouped.sparkSession.read.schema(chunks.schema).parquet(table)
    left = chunks.withColumn("other", F.explode(F.sequence("chunk", F.col("chunks") - 1)))
    right = chunks.select("component_id", F.col("chunk").alias("other"), F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                a, b = unit(np.array(row.vectors.tolist())), unit(np.array(row.other_vectors.tolist()))
                close = a @ b.T >= threshold
                if row.chunk == row.other:
                    np.fill_diagonal(close, False)
                    yield pd.DataFrame({"vec_id": row.ids, "n": close.sum(axis=1)})
                else:
                    yield pd.DataFrame({"vec_id": np.r_[row.ids, row.other_ids], "n": np.r_[close.sum(axis=1), close.sum(axis=0)]})

    pairs = left.join(right, ["component_id", "other"]).select("chunk", "other", "ids", "vectors", "other_ids", "other_vectors")
    return pairs.mapInPandas(counted, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every vector with its number of links, its group and whether it is the one kept of it."""
    usable = comparable_vectors(vectors)
    groups = components(near_links(usable, threshold)).withColumnRenamed("id", "vec_id")
    counts = link_counts(usable.join(groups, "vec_id"), threshold)
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(groups, "vec_id", "left").join(counts, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings, at a cosine of 0.95."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
