"""Secret spans against a plain search with the same expressions. All secrets are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tideway.llm import automaton, secrets

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def expected(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    bits = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAAKIA",
            "ABCDEFGHIJKLMNOP1234", "deadbeef01234567", "0a1b2c3d4e5f", "xy", "é", "漢", "\n", "hunter2hunter2", "a/b+c_d.", "-"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    return [None, "", "a" * 100_000, "token" + " " * 50_000 + "=" + "x" * 30, "secret: token: abcdefgh", *texts, texts[0]]


def test_spans_equal_a_plain_search(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", secrets.secret_spans(F.col("text")).alias("s"))
    got = {r.n: [tuple(s) for s in r.s] for r in rows.collect()}
    for n, text in enumerate(texts):
        assert got[n] == expected(text), repr(text)[:300]


def test_mask_replaces_whole_spans(spark):
    rows = spark.createDataFrame([("é password=abcdef12 end",), ("clean",), (None,), ("secret=" + "ab" * 20,)], "text string")
    spanned = rows.select("text", secrets.secret_spans(F.col("text")).alias("s"))
    got = [r[0] for r in spanned.select(secrets.masked(F.col("text"), F.col("s"))).collect()]
    assert got == ["é [secret] end", "clean", None, "[secret]"]


def test_minimal_automaton_has_no_needless_states():
    same = automaton.compile_rules([automaton.parse("(ab|cb)")])
    assert len(same.table) == 4  # start, after a or c, matched, dead
    assert same.longest(b"cb", 0, 2) == 2 and same.longest(b"ca", 0, 2) == -1
