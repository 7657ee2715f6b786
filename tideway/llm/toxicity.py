"""Toxicity: two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models predict a text word by word, and each word in steps: its first two letters, then up to
the fourth, then the rest. What a class has rarely seen after such a beginning is smoothed by counts
that both models share: how many distinct words of the whole corpus go on in that way. So a rare
insult is still known by its beginning, and a rare harmless word stays harmless.

A text's evidence is the difference of the two log-likelihoods, divided by its number of words. A
word counts only as far as it is likelier in toxic texts by more than ``TOLERANCE`` (in
log-likelihood): topics and languages differ by less, and toxic texts are so few that they lack many
harmless words by chance. A logistic curve over the root of the evidence, which sets a single insult
in a long text apart from none, gives the chance; it is fitted to labelled documents that were kept
out of the counts.

The vocabulary grows with the corpus and is never gathered. Words that make up more than
``FREQUENT`` of the corpus, of which there can be only ``1 / FREQUENT``, are looked up in a broadcast
map, which also keeps hot words out of the join. All others are joined with the table of words that
carry evidence.

Defined results: null and empty texts have no evidence; a document whose labels contradict each other
counts as toxic; without labels of both kinds nothing is evidence, and all documents get the same
score; every row gets a row, repeated or not, and columns other than ``doc_id`` take no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.batches import give_back_memory, small_batches
from tideway.session import new_run_dir

#: Runs of letters; longer ones are cut into words of eight.
WORD = re.compile(r"[^\W\d_]{1,8}")
STEPS = (2, 4)
DISCOUNT = 0.75
TOLERANCE = 3.0
FREQUENT = 1e-5
COUNTED_WORDS = 1 << 20
SLOTS = 1 << 24
TOXIC_FROM = 0.7
PULL = 1e-3


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never used: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def maybe_among(ids: DataFrame) -> Callable[[Column], Column]:
    """A test for ids that holds for all in ``ids`` and for few others: one bit for each hash slot.

    It takes the same two megabytes however many ids there are.
    """
    slot = lambda own: F.pmod(F.xxhash64(own.cast("long")), F.lit(SLOTS)) + 1
    marked = slot(F.col("doc_id"))
    parts = ids.groupBy(F.bitmap_bucket_number(marked).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(marked)).alias("bits"))
    bits = bytearray(SLOTS // 8)
    for row in parts.collect():
        bits[(row.part - 1) * len(row.bits): row.part * len(row.bits)] = row.bits
    shared = ids.sparkSession.sparkContext.broadcast(np.frombuffer(bytes(bits), np.uint8))

    @F.pandas_udf("boolean")
    def held(slots: pd.Series) -> pd.Series:
        places = slots.to_numpy() - 1
        return pd.Series((shared.value[places >> 3] >> (places & 7) & 1).astype(bool))

    return lambda own: held(slot(own))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, toxic, ordinary, n``: how often a word occurs in each class and in all ``text``.

    ``toxic`` is 1 or 0, or null where the class is unknown.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = [Counter(), Counter(), Counter()]

        def rows() -> pa.RecordBatch:
            every = list(set().union(*classes))
            ordinary, toxic, other = (np.fromiter((c[w] for w in every), np.int64, len(every)) for c in classes)
            return pa.RecordBatch.from_pydict({"word": pa.array(every, pa.string()), "toxic": toxic, "ordinary": ordinary, "n": toxic + ordinary + other})

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                classes[2 if toxic is None else toxic].update(words(text.as_py()))
            if sum(map(len, classes)) > COUNTED_WORDS:
                yield rows()
                classes = [Counter(), Counter(), Counter()]
        yield rows()
        give_back_memory()

    found = texts.select("text", "toxic").mapInArrow(counted, "word string, toxic long, ordinary long, n long")
    return found.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("toxic", "ordinary", "n")])


def step_evidence(table: DataFrame, given: str) -> Column:
    """How much likelier a continuation (one row each) is in toxic texts, after the beginning ``given``.

    ``table`` has the counts ``toxic`` and ``ordinary``, and in ``kinds`` the distinct words that go on so.
    """
    same = Window.partitionBy(given)
    shared = F.col("kinds") / F.sum("kinds").over(same)

    def chance(count: str) -> Column:
        total, seen = F.sum(count).over(same), F.count_if(F.col(count) > 0).over(same)
        return F.when(total > 0, (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + DISCOUNT * seen * shared) / total).otherwise(shared)

    return F.log(chance("toxic") / chance("ordinary"))


def word_evidence(counts: DataFrame) -> DataFrame:
    """``word, n, evidence``: how much the log-likelihood ratio of each word exceeds the tolerance."""
    begin = lambda k: F.substring("word", 1, k)
    table = counts.select("*", begin(STEPS[1]).alias("four"), begin(STEPS[0]).alias("two"), F.lit(1).alias("kinds"))
    sums = [F.sum(c).alias(c) for c in ("toxic", "ordinary", "kinds")]
    fours = table.groupBy("four", "two").agg(*sums)
    twos = fours.groupBy("two").agg(*sums).withColumn("none", F.lit(""))
    total = (table.withColumn("last", step_evidence(table, "four"))
             .join(fours.select("four", step_evidence(fours, "two").alias("middle")), "four")
             .join(twos.select("two", step_evidence(twos, "none").alias("first")), "two")
             .withColumn("ratio", F.col("first") + F.col("middle") + F.col("last")))
    return total.select("word", "n", F.greatest(F.col("ratio") - TOLERANCE, F.lit(0.0)).alias("evidence"))


def text_evidence(docs: DataFrame, frequent: dict[str, float], evident: DataFrame) -> DataFrame:
    """``doc_id, evidence`` of every row of ``docs``: the mean evidence of its words.

    ``frequent`` has the evidence of frequent words, ``evident`` that of the others (if they have any).
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    @F.pandas_udf("n long, evidence double, rare array<string>")
    def looked_up(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = words(text)
            rare = [w for w in found if w not in shared.value]
            rows.append((len(found), sum(shared.value.get(w, 0.0) for w in found), rare))
        return pd.DataFrame(rows, columns=["n", "evidence", "rare"])

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), looked_up("text").alias("found"))
    # A document without rare words meets the join under a key of its own, which is no word.
    rare = F.when(F.size("found.rare") > 0, F.col("found.rare")).otherwise(F.array(F.col("row").cast("string")))
    rows = rows.select("doc_id", "row", "found.n", F.col("found.evidence").alias("common"), F.explode(rare).alias("word"))
    sums = rows.join(evident, "word", "left").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n").alias("n"), (F.first("common") + F.coalesce(F.sum("evidence"), F.lit(0.0))).alias("evidence"))
    return sums.select("doc_id", (F.col("evidence") / F.greatest("n", F.lit(1))).alias("evidence"))


def fitted_curve(evidence: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method with a weak pull towards 0."""
    x, curve = np.c_[evidence, np.ones(len(evidence))], np.zeros(2)
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        bend = (x * (times * chance * (1 - chance))[:, None]).T @ x + PULL * np.eye(2)
        curve += np.linalg.solve(bend, x.T @ (times * (toxic - chance)) - PULL * curve)
    return float(curve[0]), float(curve[1])


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` of every document: the chance that it is toxic, learned from ``labels``."""
    spark = docs.sparkSession
    small_batches(spark)
    folder = new_run_dir(spark, "toxicity")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    for_curve = F.xxhash64("doc_id") % 5 == 0
    labelled = written(labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")), "labels")
    counted = labelled.where(~for_curve)
    # Only texts that may have a label meet the labels; the others stay where they are.
    maybe = maybe_among(counted)(F.col("doc_id"))
    texts = docs.where(maybe).select("doc_id", "text").join(counted, "doc_id", "left").select("text", "toxic").union(
        docs.where(~maybe).select("text", F.lit(None).cast("int")))
    known = written(word_evidence(written(word_counts(texts), "words")), "evidence")
    often = F.col("n") > FREQUENT * (known.agg(F.sum("n")).first()[0] or 0)
    frequent = {r.word: r.evidence for r in known.where(often).collect()}
    evident = written(known.where(~often & (F.col("evidence") != 0)).select("word", "evidence"), "rare")
    found = written(text_evidence(docs, frequent, evident), "documents")
    root = F.sqrt("evidence")
    points = found.join(labelled.where(for_curve), "doc_id").groupBy(F.round(root, 3).alias("evidence"), "toxic").count().toPandas()
    slope, offset = fitted_curve(*(points[c].to_numpy(float) for c in ("evidence", "toxic", "count")))
    return found.select("doc_id", (1 / (1 + F.exp(-(root * slope + offset)))).alias("score"))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of the labelled ones."""
    scores = toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return scores.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
