"""Secret scans: every rule's expression in one automaton, one pass over the bytes of a text.

A rule has a head (what announces a secret) and a body (the secret's own characters). The combined
automaton reports where a body has begun; the match is then extended to its ends with the rule's
own small automata: backwards to the leftmost start, forwards over the longest body. Matches of
one kind never overlap, and those with a body shorter than the rule asks for are dropped.

Defined results: a null or empty text has no spans. Very long texts are scanned whole. Rows are
independent, so repeated rows give repeated results and other columns pass through unchanged.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.llm.automaton import Automaton, backwards, compile_rules, parse, scan

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SCANNED_BYTES = 32 << 20


@dataclass(frozen=True)
class Rule:
    """``least`` body characters make a secret. After ``reported`` of them the scan reports a place:
    many keep false alarms rare, few keep the automaton small; 1 where even a short match takes its
    characters from later ones."""

    kind: str
    head: str
    body: str
    least: int
    reported: int
    any_case_head: bool = False


#: In the order that spans with the same start are listed in.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=\\-]", 6, 1, True),
    Rule("access", "AKIA", "[A-Z0-9]", 16, 4),
    Rule("hex", "", "[0-9a-f]", 24, 8),
)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        heads = [parse(r.head, r.any_case_head) for r in rules]
        bodies = [parse(r.body) for r in rules]
        self.all = compile_rules([("cat", h, *[b] * r.reported) for r, h, b in zip(rules, heads, bodies)], anywhere=True)
        self.heads = [compile_rules([h]) for h in heads]
        self.bodies = [compile_rules([("star", b)]) for b in bodies]
        self.back = [compile_rules([backwards(("cat", h, b, ("star", b)))]) for h, b in zip(heads, bodies)]

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Spans in code points of each text, by start, then in the rules' order."""
        out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        joined = b"\xff".join(texts)  # a byte that no text holds and that no rule passes over
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        places, states = scan(self.all, np.frombuffer(joined, np.uint8))
        for k, rule in enumerate(self.rules):
            done = 0
            for p in places[(self.all.accepts[states] >> k & 1).astype(bool)].tolist():
                if p < done:
                    continue
                own = int(np.searchsorted(begins, p, side="right")) - 1
                first, last = int(begins[own]), int(begins[own + 1]) - 1
                start = self.back[k].longest(joined, p, max(first, done) - 1, -1)
                if start < 0:
                    continue  # its head lies within the match before
                body = self.heads[k].longest(joined, start, last)
                done = self.bodies[k].longest(joined, body, last)
                if done - body >= rule.least:
                    text = joined[first:done]
                    head = len(text[: start - first].decode())
                    out[own].append((rule.kind, head, head + len(text[start - first:].decode())))
        order = {r.kind: k for k, r in enumerate(self.rules)}
        return [sorted(found, key=lambda s: (s[1], order[s[0]])) for found in out]


@functools.lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The compiled rules, built once in each Python process."""
    return Scanner(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (kind, start, end) of the secrets in a text column; ends are exclusive."""

    @F.arrow_udf(SPANS)
    def spans_of(texts: pa.Array) -> pa.Array:
        found, part, size = [], [], 0
        for text in texts:
            part.append((text.as_py() or "").encode())
            size += len(part[-1])
            if size >= SCANNED_BYTES:
                found += scanner(rules).spans(part)
                part, size = [], 0
        found += scanner(rules).spans(part) if part else []
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], ARROW_SPANS)

    return spans_of(text)


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span (also where spans overlap) replaced by one mask."""
    start = F.aggregate(
        F.array_sort(spans, lambda a, b: a["start"] - b["start"]),
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
            F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0))),
                     F.when(s["start"] >= acc["at"], F.lit(mask)).otherwise(F.lit(""))).alias("done"),
            s["end"].alias("at"))),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, start).otherwise(text)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans as text, and their digest."""
    found = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", secret_spans(F.col("text")).alias("found"))
    listed = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), *[count(r.kind) for r in RULES],
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
