"""Chat formatting: links tool calls with their results and writes both as canonical JSON.

Calls and results meet in a hash join on conversation and identifier. A call may need the results
of other calls of its conversation; its step is one more than the largest step among those, so
ordering by step puts every call after all that it needs. Steps are found for all conversations at
once, and no conversation has to fit into one task: chains in which each call needs one other are
followed in leaps that double, and only calls that need several take a join for each level. Arguments are checked
against the schema of their tool, and every call becomes one JSON text with sorted keys.

Defined results: of several results with one identifier the first turn counts (ties: the smaller
text); repeated calls with one identifier are one call, chosen likewise; calls without a result say
so; calls that need each other in a circle, or need an unknown call, have no step; null arguments
and texts that are not JSON (NaN is none) are problems, not failures; half of a surrogate pair stays
escaped; calls without an identifier or a conversation are left out.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.session import new_run_dir

#: The Python types of JSON schema's names. A boolean is no number.
JSON_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def problem(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema (type, enum, required, properties, items)."""
    wanted = [schema["type"]] if isinstance(schema.get("type"), str) else schema.get("type", [])
    fits = lambda kind: isinstance(value, JSON_TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))
    if wanted and not any(map(fits, wanted)):
        return f"{at} is no {' or '.join(wanted)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the allowed values"
    if isinstance(value, list) and "items" in schema:
        return next((p for k, v in enumerate(value) if (p := problem(v, schema["items"], f"{at}[{k}]"))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = [k for k in schema.get("required", []) if k not in value]
        unknown = [k for k in sorted(value) if k not in known] if schema.get("additionalProperties") is False else []
        if missing or unknown:
            return f"{at}.{missing[0]} is missing" if missing else f"{at}.{unknown[0]} is unknown"
        return next((p for k in sorted(value) if k in known and (p := problem(value[k], known[k], f"{at}.{k}"))), None)
    return None


def no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def canonical(parts: dict) -> str:
    """JSON with sorted keys, no spaces, and text as it is but for lone surrogates, which no encoding has."""
    written = json.dumps(parts, sort_keys=True, ensure_ascii=False, separators=(",", ":"), allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", written)


def formatted(call_id: Column, name: Column, arguments: Column, result: Column, schemas: dict[str, dict]) -> Column:
    """``problem`` and ``json`` of each call: keys sorted, no spaces, text as it is."""

    @F.pandas_udf("problem string, json string")
    def written(call_id: pd.Series, name: pd.Series, arguments: pd.Series, result: pd.Series) -> pd.DataFrame:
        rows = []
        for own, tool, text, answer in zip(call_id, name, arguments, result):
            parts = {"id": own, "name": tool, "result": answer}
            try:
                value = json.loads(text or "", parse_constant=no_number)
                wrong = problem(value, schemas[tool]) if tool in schemas else "unknown tool"
                line = canonical(parts | {"arguments": value})
            except (ValueError, RecursionError):
                wrong, line = "arguments are no JSON", canonical(parts | {"arguments": text})
            rows.append((wrong or (None if answer is not None else "no result"), line))
        return pd.DataFrame(rows, columns=["problem", "json"])

    return written(call_id, name, arguments, result)


def steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step`` of every call that can be ordered, from its ``needs``."""
    spark = calls.sparkSession
    folder = new_run_dir(spark, "call-steps")
    key = ["conv_id", "call_id"]

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    needs = calls.select(*key, F.array_distinct(F.coalesce("needs", F.array())).alias("needs"))
    # Every call points to the start of its chain: the call before it that needs none, or several.
    one = F.size("needs") == 1
    chains = written(needs.select(*key, F.when(one, F.col("needs")[0]).otherwise(F.col("call_id")).alias("start"), one.cast("long").alias("far"),
                                  (~one).alias("found")), "chains-0")
    total, leap = calls.count(), 0
    while not chains.where("not found").isEmpty() and 1 << leap <= 2 * total:  # circles never find a start
        leap += 1
        further = chains.select("conv_id", F.col("call_id").alias("start"), F.col("start").alias("next"), F.col("far").alias("more"), F.col("found").alias("ends"))
        moved = chains.where("not found").join(further, ["conv_id", "start"]).select(*key, F.col("next").alias("start"), (F.col("far") + F.col("more")).alias("far"),
                                                                                   F.col("ends").alias("found"))
        chains = written(chains.where("found").union(moved), f"chains-{leap}")
    chains = chains.where("found").drop("found")

    # Starts that need several calls follow level by level; ``at`` is the step of a need, once known.
    of_need = chains.select("conv_id", F.col("call_id").alias("needed"), "start", "far")
    open_needs = written(needs.where(F.size("needs") > 1).select(*key, F.explode("needs").alias("needed")).join(of_need, ["conv_id", "needed"], "left").select(
        *key, "start", "far", F.lit(None).cast("long").alias("at")), "needs-0")
    ready = written(needs.where(F.size("needs") == 0).select(*key, F.lit(0).cast("long").alias("step")), "starts/level=0")
    level = 0
    while not ready.isEmpty() and not open_needs.isEmpty():
        level += 1
        known = ready.select("conv_id", F.col("call_id").alias("start"), "step")
        open_needs = written(open_needs.join(ready.select(*key), key, "left_anti").join(known, ["conv_id", "start"], "left").select(
            *key, "start", "far", F.coalesce("at", F.col("step") + F.col("far")).alias("at")), f"needs-{level}")
        ready = written(open_needs.groupBy(*key).agg(F.count_if(F.isnull("at")).alias("open"), (F.max("at") + 1).alias("step")).where(
            "open = 0").select(*key, "step"), f"starts/level={level}")
    starts = spark.read.schema(ready.schema).parquet(f"{folder}/starts").select("conv_id", F.col("call_id").alias("start"), F.col("step").alias("first"))
    return chains.join(starts, ["conv_id", "start"]).select(*key, (F.col("first") + F.col("far")).cast("int").alias("step"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call, with its step, its first problem and its canonical JSON.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON text) and needs (call ids);
    ``results`` has conv_id, call_id, turn and text. ``schemas`` has a JSON schema for each tool.
    """
    key = ["conv_id", "call_id"]
    calls = calls.dropna(subset=key).groupBy(*key).agg(
        F.min(F.struct("turn", "name", "arguments", "needs")).alias("c")).select(*key, "c.*")
    results = results.groupBy(*key).agg(F.min(F.struct("turn", "text"))["text"].alias("result"))
    table = new_run_dir(calls.sparkSession, "linked-calls")
    calls.join(results, key, "left").write.parquet(table)
    linked = calls.sparkSession.read.parquet(table)
    text = formatted(F.col("call_id"), F.col("name"), F.col("arguments"), F.col("result"), schemas)
    return linked.join(steps(linked.select(*key, "needs")), key, "left").withColumn("out", text).select(
        *key, "turn", "step", "name", F.col("out.problem").alias("problem"), F.col("out.json").alias("json"))
