"""Importance resampling: the documents that look most like a target collection, with some chance.

1. The features of a text (runs of words) fall into a fixed number of buckets. Counting both
   collections gives one gain for each bucket: how much likelier it is in the target. A document's
   weight is the mean gain of its features, looked up in one array.
2. Random noise that follows from the document's id is added to each weight, so that taking the
   highest scores draws without replacement in proportion to the weights.
3. The score of the last document drawn is found by selection, not by sorting everything. Every
   partition names the median of the keys it still holds; their median, weighted by how many keys
   stand behind each, splits the rest so that at least a quarter of it is ruled out. Only a handful
   of numbers for each partition reach the driver. Just the winners are sorted.

Defined results: a text that is null or has no words weighs 0; documents with too few words are
scored and never drawn; equal scores go to the smaller id, a null id last; repeated rows are
documents of their own, of which as many are drawn as fit; other columns take no part; empty tables
give no rows, and an empty target gives every bucket the gain that its counts imply.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.batches import give_back_memory, small_batches
from tideway.session import new_run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = "2024"
#: With so few keys left, the cutoff is read off them directly.
KEYS_AT_ONCE = 10_000

NO_ID = np.iinfo(np.int64).max


def feature_buckets(text: str | None, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its features."""
    words = [w.encode() for w in WORD.findall((text or "").translate(CAPITALS))]
    runs = [words] + [[b" ".join(words[k:k + n]) for k in range(len(words) - n + 1)] for n in range(2, longest_run + 1)]
    features = [f for run in runs for f in run]
    return len(words), np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % buckets


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(feature_buckets(text, longest_run, buckets)[1], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": held, "n": counts[held]})
        give_back_memory()

    counts = np.zeros(buckets)
    for row in texts.select("text").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    n = len(docs)
    ratios = (target + 1) * (docs.sum() + n) / ((docs + 1) * (target.sum() + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: Column, seed: str) -> Column:
    """Gumbel noise in thousandths, drawn from the digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def scored(docs: DataFrame, gains: np.ndarray, longest_run: int, seed: str) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, found = feature_buckets(text, longest_run, len(shared.value))
            rows.append((words, len(found), int(shared.value[found].sum()) // max(1, len(found))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    weighted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), weighed("text").alias("found")).select("doc_id", "found.*")
    return weighted.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def partition_median(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The median key of one partition and the number of its keys."""
    held = [b for b in batches if len(b)]
    if held:
        lost, own = (np.concatenate([b[c].to_numpy() for b in held]) for c in ("lost", "id"))
        middle = np.lexsort((own, lost))[len(lost) // 2]
        yield pd.DataFrame({"n": [len(lost)], "lost": lost[[middle]], "id": own[[middle]]})


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The key ``(lost, id)`` of rank ``wanted``, from 1, in ascending order.

    ``keys`` is read in every round and should be a stored table.
    """
    keys = keys.select("lost", "id")
    while True:
        medians = sorted((m.lost, m.id, m.n) for m in keys.mapInPandas(partition_median, "n long, lost long, id long").collect())
        sizes = np.cumsum([n for _, _, n in medians])
        if sizes[-1] <= KEYS_AT_ONCE:
            return sorted((k.lost, k.id) for k in keys.collect())[wanted - 1]
        lost, own, _ = medians[int(np.searchsorted(sizes, sizes[-1] / 2))]
        before = (F.col("lost") < lost) | (F.col("lost") == lost) & (F.col("id") < own)
        same = (F.col("lost") == lost) & (F.col("id") == own)
        ahead, ties = keys.agg(F.count_if(before), F.count_if(same)).first()
        if wanted <= ahead:
            keys = keys.where(before)
        elif wanted <= ahead + ties:
            return lost, own
        else:
            wanted -= ahead + ties
            keys = keys.where(~before & ~same)


def numbered(rows: DataFrame, order: list[Column], into: str) -> DataFrame:
    """The rows with their place in the order, from 1, without gathering them in one task."""
    spark = rows.sparkSession
    placed = rows.orderBy(*order).withColumn(into, F.monotonically_increasing_id())
    folder = new_run_dir(spark, "numbered")
    placed.write.parquet(folder)
    placed = spark.read.schema(placed.schema).parquet(folder)
    part = F.shiftright(into, 33)  # the upper bits hold the partition, the lower ones the place within it
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([0, *(s["count"] for s in sizes)]).tolist()
    begins = spark.createDataFrame([(s.part, n) for s, n in zip(sizes, starts)], "part long, begin long")
    return placed.join(F.broadcast(begins), part == F.col("part")).withColumn(
        into, F.col(into).bitwiseAND(F.lit((1 << 33) - 1)) + F.col("begin") + 1).drop("part", "begin")


def resampled(docs: DataFrame, target: DataFrame, drawn_percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
              longest_run: int = LONGEST_RUN, buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn."""
    spark = docs.sparkSession
    small_batches(spark)
    gains = bucket_gains(*(bucket_counts(t, longest_run, buckets) for t in (docs, target)))
    folder = new_run_dir(spark, "resampling")
    scores = scored(docs, gains, longest_run, seed).withColumn("lost", -F.col("score")).withColumn("id", F.coalesce("doc_id", F.lit(NO_ID)))
    scores.write.parquet(folder)
    scores = spark.read.schema(scores.schema).parquet(folder)
    long_enough = F.col("n_words") >= least_words
    wanted = drawn_percent * scores.where(long_enough).count() // 100
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    none = F.lit(None).cast("long")
    if not wanted:
        return scores.withColumn("rank", none).select(columns)
    lost, own = cutoff(scores.where(long_enough), wanted)
    drawn = long_enough & ((F.col("lost") < lost) | (F.col("lost") == lost) & (F.col("id") <= own))
    winners = numbered(scores.where(drawn), [F.col("lost"), F.col("id")], "rank")
    winners = winners.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))  # copies of the last one may be too many
    return winners.select(columns).union(scores.where(~drawn).withColumn("rank", none).select(columns))


def resampling_report(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resampled(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
