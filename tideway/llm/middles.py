"""Fill-in-the-middle: texts cut into prefix, middle and suffix, with the middle moved to the end.

A text is a row of units (words, or single characters between them). One match of the whole text
against "any number of units" keeps where every repetition ended, so the number of units and both
cuts are read off that list and no loop walks over the text. Cuts always fall between units.

Which texts are changed, where they are cut and in which order the parts stand follows from a digest
of the document's id alone: a repeated run gives the same texts, whatever the partitions.

Defined results: null and empty texts, and texts that hold one of the marks themselves, stay plain
(null counts as empty); a null id is cut like an id without digits; repeated rows give repeated
results; other columns pass through, but a column named like ``into`` is replaced.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.batches import small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = "[A-Za-z]+|[^A-Za-z]"
CHANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
SEED = "1"

CUT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("output", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])


def draws(doc_id: Column, seed: str = SEED) -> Column:
    """Four numbers of 32 bits for each id, from the digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])


def cut_text(text: str, drawn: list[int], units: regex.Pattern, changed_percent: int, suffix_first_percent: int) -> tuple:
    """Number of units, form (plain, psm or spm), the text in that form, and the lengths of prefix and middle."""
    first, second, change, order = drawn
    ends = units.fullmatch(text).ends(1)
    n = len(ends)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or change % 100 >= changed_percent:
        return n, "plain", text, None, None
    a, b = sorted(ends[k - 1] if k else 0 for k in (first % (n + 1), second % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return n, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", a, b - a
    return n, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", a, b - a


def middle_last(docs: DataFrame, into: str = "cut", seed: str = SEED, unit: str = UNIT, changed_percent: int = CHANGED_PERCENT,
                suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Adds ``into``: a struct of n, form, output, prefix_chars and middle_chars for each ``text``.

    ``unit`` must match any single character, else texts could not be cut into units.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf("struct<n: long, form: string, output: string, prefix_chars: long, middle_chars: long>")
    def cut(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        units = regex.compile(f"({unit})*+")
        rows = (cut_text(t.as_py() or "", d.as_py(), units, changed_percent, suffix_first_percent) for t, d in zip(texts, drawn))
        return pa.array([dict(zip(CUT.names, row)) for row in rows], CUT)

    return docs.withColumn(into, cut(F.col("text"), draws(F.col("doc_id"), seed)))


def restored(output: Column, form: Column) -> Column:
    """The original text of an output: its parts between the marks, back in their order."""
    part = lambda k: F.element_at(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), k)
    return (F.when(form == "psm", F.concat(part(2), part(4), part(3)))
            .when(form == "spm", F.concat(part(3), part(4), part(2))).otherwise(output))


def middles_report(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut, with digests of its new text and of the text rebuilt from it."""
    cut = middle_last(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    digest = lambda text: F.sha2(text, 256)
    return cut.select(F.col("doc_id").cast("long").alias("doc_id"), "cut.n", "cut.form", "cut.prefix_chars", "cut.middle_chars",
                      digest(F.col("cut.output")).alias("output_sha256"), digest(restored(F.col("cut.output"), F.col("cut.form"))).alias("restored_sha256"))
