"""Fill-in-the-middle against a plain walk over the units of small made-up texts."""

from __future__ import annotations

import hashlib
import re

from tideway.llm import middles

TEXTS = ["one two, three", "", None, "word", "   ", "é ß 漢字 x\n\ty", "<P> stands here", "almost <S but not", "ends with <", "P>S>M>", "a" * 50_000, "ab, " * 3000, "one two, three"]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", text, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_texts_are_cut_and_rebuilt(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS * 20)] + [(None, "no id here", "x"), (5, "the same id again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    cut = middles.middle_last(docs)
    assert cut.columns == ["doc_id", "text", "n", "cut"]
    got = cut.select("doc_id", "text", "cut.*", middles.restored(middles.F.col("cut.output"), middles.F.col("cut.form")).alias("again")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == expected(r.doc_id, r.text)
        assert r.again == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert middles.middle_last(docs.limit(0)).count() == 0


def test_shares_and_units_are_parameters(spark):
    docs = spark.createDataFrame([(k, "def f(x):\n  return x\n") for k in range(200)], "doc_id long, text string")
    forms = lambda **how: {r.form for r in middles.middle_last(docs, **how).select("cut.form").collect()}
    assert forms(changed_percent=0) == {"plain"} and forms(changed_percent=100, suffix_first_percent=100) == {"spm"}
    lines = middles.middle_last(docs, unit="[^\n]*\n|[^\n]+", changed_percent=100).select("cut.*").collect()
    assert {r.n for r in lines} == {2} and {r.prefix_chars for r in lines} == {0, 10, 21}
