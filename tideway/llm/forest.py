"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree orders the vectors by a 64-bit hash string; the sorted array is the tree, and all
vectors that share a prefix with a query lie side by side in it. A search descends to the longest
prefixes that any vector shares with the query, then ascends in all trees together, one bit at a
time, until it has gathered enough candidates, which are then compared exactly.

Vectors are dealt at random into shards of bounded size, each a small forest of its own. Every
query visits every shard, in blocks, and keeps the best of what the shards return. How many
candidates a good answer needs depends on the data: unrelated vectors of 64 components lie almost
equally far from a query, and 0.9 of its true nearest ones are found only among half of all rows.

Defined results: vectors that are null, zero or hold null or non-finite components take no part;
ties go to the smaller id; repeated ids are searched each, and a query never finds its own id; with
fewer candidates than asked for, all are returned; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideway.llm.vectors import comparable_vectors, matrix, sign_codes

NEAREST = 20
TREES = 32
CANDIDATE_SHARE = 0.65
SHARD_ROWS = 4096
BITS = 64


class Forest:
    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        self.vectors = vectors.astype(np.float32)
        codes = [sign_codes(vectors, seed) for seed in range(trees)]
        self.orders = [np.argsort(c, kind="stable") for c in codes]
        self.sorted = [c[o] for c, o in zip(codes, self.orders)]

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query the places of at least ``wanted`` vectors (all, if there are fewer)."""
        codes = [sign_codes(queries, seed) for seed in range(len(self.orders))]
        first = np.zeros((BITS + 1, len(self.orders), len(queries)), np.int32)
        last = np.full_like(first, len(self.vectors))
        deepest = np.zeros(len(queries), np.int64)
        for depth in range(1, BITS + 1):
            rest = np.uint64((1 << (BITS - depth)) - 1)
            for tree, (own, code) in enumerate(zip(self.sorted, codes)):
                first[depth, tree] = np.searchsorted(own, code & ~rest, side="left")
                last[depth, tree] = np.searchsorted(own, code | rest, side="right")
            shared = (last[depth] - first[depth]).sum(axis=0)
            deepest[shared >= wanted] = depth  # above it, fewer places than wanted are in reach
            if not (shared >= wanted).any():
                break
        for q, depth in enumerate(deepest):
            seen = np.zeros(len(self.vectors), bool)
            while True:
                for order, a, b in zip(self.orders, first[depth, :, q], last[depth, :, q]):
                    seen[order[a:b]] = True
                    if (enough := np.count_nonzero(seen) >= wanted):
                        break
                if enough or not depth:
                    break
                depth -= 1
            yield np.flatnonzero(seen)


def nearest(vectors: pd.DataFrame, queries: pd.DataFrame, k: int, share: float, trees: int) -> pd.DataFrame:
    """The ``k`` nearest of the vectors found for each query, by inner product in double precision."""
    base, ids, wanted = matrix(vectors["embedding"]), vectors["vec_id"].to_numpy(), matrix(queries["embedding"])
    forest = Forest(base, trees)
    enough = min(len(base), max(k, int(np.ceil(share * len(base)))) + 1)  # the query itself may be among them
    out = []
    for own, query, places in zip(queries["vec_id"], wanted, forest.candidates(wanted, enough)):
        places = places[ids[places] != own]
        rough = forest.vectors[places] @ query.astype(np.float32)
        if len(places) > k:  # single precision only discards what is clearly too far
            slack = 1e-5 * max(1.0, float(np.abs(rough).max()))
            places = places[rough >= np.partition(rough, -k)[-k] - slack]
        scores = (base[places] * query).sum(axis=1)
        best = np.lexsort((ids[places], -scores))[:k]
        out.append(pd.DataFrame({"query_id": own, "vec_id": ids[places[best]], "score": scores[best]}))
    return pd.concat(out)


def search(vectors: DataFrame, is_query: Column, k: int = NEAREST, share: float = CANDIDATE_SHARE, trees: int = TREES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest vectors of each query row."""
    rows = comparable_vectors(vectors).withColumn("is_query", is_query)
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-n_queries // SHARD_ROWS) or 1
    deal = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>"))
    base = rows.select("vec_id", "embedding", deal(shards, 1).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("is_query").select("vec_id", "embedding", every(shards).alias("shard"), deal(blocks, 2).alias("block"))

    def found(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return nearest(left, right, k, share, trees)

    each = base.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        found, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    return search(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
