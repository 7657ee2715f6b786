"""Licence scans by canonical digests.

A text is put into canonical form: lower case, no punctuation, no copyright lines, one spelling of
equivalent words. Its digest is then looked up among those of known licences by a hash join. Whole
texts are looked up, and so is every single line, because notices are often one line of a longer
text. Known licences are few (their number has nothing to do with the corpus), so they are broadcast.

Defined results: null and empty texts, and those of copyright lines only, have no digest and no
licence; repeated rows are reported each; other columns take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.license_texts import EQUIVALENT, LICENSES

#: Of a line in plain form: "copyright 2020 ...", "copyright yyyy ...", "c 2020 ...", "copyright c ...", "all rights reserved".
COPYRIGHT_LINE = r"^((copyright )?((c|©) )?\d{4}( |$)|copyright (c|©|by)( |$)|copyright (yyyy|year) |all rights reserved$)"


def plain_lines(text: Column) -> Column:
    """The lines of a text in lower case and without punctuation; no empty and no copyright lines."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n"), lambda line: F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}©]+", " ")))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


def respelled(plain: Column) -> Column:
    for spelling, usual in EQUIVALENT:
        plain = F.regexp_replace(plain, rf"\b{spelling}\b", usual)
    return plain


def digest(plain: Column) -> Column:
    """The digest of the canonical form; none for an empty text."""
    return F.when(plain != "", F.sha2(respelled(plain), 256))


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]]) -> DataFrame:
    """``digest`` and ``license`` of known texts."""
    texts = spark.createDataFrame(licenses, "license string, text string")
    return texts.select(digest(F.array_join(plain_lines(F.col("text")), " ")).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id``, ``digest``, ``license`` of the whole text, and ``notices`` of single lines, sorted."""
    spark = docs.sparkSession
    known = F.broadcast(known_digests(spark, licenses or LICENSES))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), plain_lines(F.col("text")).alias("lines"))
    whole = rows.select("doc_id", "row", digest(F.array_join("lines", " ")).alias("digest")).join(known, "digest", "left")
    notices = (rows.select("row", F.explode(F.array_distinct("lines")).alias("line")).select("row", digest(F.col("line")).alias("digest"))
               .join(known, "digest").groupBy("row").agg(F.array_sort(F.collect_set("license")).alias("notices")))
    return whole.join(notices, "row", "left").select("doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
