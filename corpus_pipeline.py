"""From raw documents to packed training sequences, in stages that are written one after the other.

Each stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept, and the folder of the
other tables. All but the last return the columns of the documents. A stage never drops a document
for a null id or text; rows that repeat both count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm import packing, quality, repeats, secrets, shingles
from tideway.session import new_run_dir

#: Passages of more than 50 words go where they repeat; 51 words of only three letters take 203 bytes.
PASSAGE_BYTES = 200


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text and, if they carry it, its length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the ``labels`` table."""
    model = quality.fit_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(spark, F.col("text"), model) >= quality.GOOD_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates.

    It stays once, however often it was delivered.
    """
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    groups = shingles.near_duplicate_documents(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    copies = rows.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    least = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "copies"))
    first = groups.join(copies, "row").groupBy("component_id").agg(least.alias("first")).select("first.row", "first.copies")
    folder = new_run_dir(spark, "kept-documents")
    first.write.parquet(folder)
    kept = rows.join(spark.read.schema(first.schema).parquet(folder), "row")
    # Only documents with copies have to meet; the texts of all others stay where they are.
    return kept.where("copies = 1").union(kept.where("copies > 1").dropDuplicates(["row"])).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that occur more than once in the corpus.

    A character of which a cut leaves only some bytes goes too.
    """
    cut = repeats.without_repeats(docs, PASSAGE_BYTES)
    kept = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    return with_text(cut, F.when(F.col("n_removed") > 0, kept).otherwise(F.col("text"))).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with every secret replaced by a mask."""
    found = docs.withColumn("secret_spans", secrets.secret_spans(F.col("text")))
    return with_text(found, secrets.masked(F.col("text"), F.col("secret_spans"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, each with its training sequence and its place there."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{k}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{k}")
    return docs
