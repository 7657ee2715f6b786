"""Licence lookup, tool-call linking and the quality model on small made-up rows."""

from __future__ import annotations

import json
import random
from importlib.resources import files

import numpy as np

from tideway.llm import licenses, quality, tool_calls
from tideway.llm.license_texts import LICENSES


def test_licences_survive_formatting(spark):
    mit = LICENSES[0][1]
    texts = [mit, "Copyright (c) 2020 Made Up\n\n" + mit.upper().replace(",", " ;"), "words\nReleased under the MIT licence!\nmore words",
             None, "", "Copyright 2021 Nobody", mit + " and more", "released under the mit license"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, license string")
    got = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [got[k].license for k in range(8)] == ["MIT", "MIT", None, None, None, None, None, "MIT"]
    assert got[2].notices == ["MIT"] and got[6].notices == [] and got[3].digest is None and got[5].digest is None
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_whole_texts_of_long_licences_are_known(spark):
    folder = files("tideway.llm") / "whole_licenses"
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = [(n, (folder / f"{n}.txt").read_text("utf-8")) for n in names]
    texts.append(("Apache-2.0", texts[0][1].replace("[yyyy] [name of copyright owner]", "2020 Made Up")))
    texts.append(("GPL-3.0", texts[2][1].split("How to Apply These Terms")[0]))
    clauses = """Copyright (c) 2020, Made Up\nAll rights reserved.\n
Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n
{0} Redistributions of source code must retain the above copyright notice, this\n  list of conditions and the following disclaimer.\n
{1} Redistributions in binary form must reproduce the above copyright notice,\n  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.\n\n"""
    third = "{2} Neither the name of the copyright holder nor the names of its\n  contributors may be used to endorse or promote products derived from\n  this software without specific prior written permission.\n\n"
    as_is = (folder / "BSD-3-Clause_regents.txt").read_text("utf-8").partition("THIS SOFTWARE")
    as_is = "THIS SOFTWARE" + as_is[2].replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT HOLDER OR")
    for marks in (("1.", "2.", "3."), "***"):
        texts += [("BSD-2-Clause", clauses.format(*marks) + as_is), ("BSD-3-Clause", "BSD 3-Clause License\n\n" + (clauses + third).format(*marks) + as_is)]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.license for r in licenses.find_licenses(docs).collect()}
    assert [got[k] for k in range(len(texts))] == [n for n, _ in texts]


def test_calls_are_linked_ordered_and_checked(spark):
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}, "additionalProperties": False}}
    calls = spark.createDataFrame([  # made up for the test
        (1, "x", 1, "add", '{"a": 1}', None), (1, "y", 3, "add", '{"a":true}', ["x"]), (1, "z", 5, "add", '{"b":1}', ["x", "y"]),
        (1, "x", 9, "add", '{"a": 2}', None), (2, "x", 1, "gone", "{}", []), (2, "p", 2, "add", None, ["q"]), (2, "q", 3, "add", '{"a":1}', ["p"]),
        (2, "r", 3, "add", '{"a":1}', ["unknown"]), (2, None, 4, "add", "{}", None)],
        "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "x", 2, "é"), (1, "x", 4, "later"), (2, "q", 4, "r"), (3, "x", 1, "lost")], "conv_id long, call_id string, turn int, text string")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.step, r.problem) for k, r in got.items()} == {
        (1, "x"): (0, None), (1, "y"): (1, "arguments.a is no integer"), (1, "z"): (2, "arguments.a is missing"), (2, "x"): (0, "unknown tool"),
        (2, "p"): (None, "arguments are no JSON"), (2, "q"): (None, None), (2, "r"): (None, "no result")}
    assert got[1, "x"].json == '{"arguments":{"a":1},"id":"x","name":"add","result":"é"}'
    assert json.loads(got[2, "p"].json)["arguments"] is None
    assert tool_calls.link_tool_calls(calls.limit(0), results, schemas).count() == 0


def test_long_chains_and_joined_branches_are_ordered(spark):
    chain = [("c", f"k{k}", [f"k{k - 1}"] if k else []) for k in range(37)]  # made-up calls
    joined = [("c", "both", ["k36", "k3"]), ("c", "next", ["both"]), ("c", "all", ["next", "k0", "both"]), ("c", "again", ["all", "k1"]), ("c", "lost", ["k1", "gone"]),
              ("c", "after", ["lost"]), ("d", "k1", []), ("d", "a", ["b"]), ("d", "b", ["a"]), ("d", "in", ["a", "k1"]), ("d", "null", [None])]
    calls = spark.createDataFrame(chain + joined, "conv_id string, call_id string, needs array<string>")
    got = {(r.conv_id, r.call_id): r.step for r in tool_calls.steps(calls).collect()}
    assert got == {**{("c", f"k{k}"): k for k in range(37)}, ("c", "both"): 37, ("c", "next"): 38, ("c", "all"): 39, ("c", "again"): 40, ("d", "k1"): 0}


def test_odd_arguments_are_problems_and_not_failures(spark):
    schemas = {"t": {"properties": {"a": {"type": ["integer", "null"]}}}}
    texts = ['{"a":null}', '{"a":"x"}', '{"a":NaN}', r'{"b":"\ud83d"}', r'{"b":"\ud83d\ude00"}', '{"b":1e999}', "[" * 100_000, None]
    calls = spark.createDataFrame([(1, str(k), 1, "t", t, None) for k, t in enumerate(texts)] + [(None, "x", 1, "t", "{}", None)],
                                  "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, str(k), 2, "r") for k in range(len(texts))], "conv_id long, call_id string, turn int, text string")
    got = {int(r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    no = "arguments are no JSON"
    assert [got[k].problem for k in range(len(texts))] == [None, "arguments.a is no integer or null", no, None, None, no, no, no]
    assert got[3].json.startswith(r'{"arguments":{"b":"\ud83d"}') and json.loads(got[4].json)["arguments"] == {"b": "\U0001f600"}


def test_quality_is_learned_and_held_out_labels_are_not(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(60)).capitalize() + "."
    junk = lambda: " ".join(word() + rng.choice(["###", "!!", " |"]) for _ in range(60))
    rows = [(k, junk() if k % 4 == 0 else good(), int(k % 4 != 0)) for k in range(1200)] + [(5000, None, None), (5001, "", None), (None, "text", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    model = quality.fit_model(docs, labels)
    wrong = labels.withColumn("quality", quality.F.when(~quality.held_out(quality.F.col("doc_id")), quality.F.col("quality")).otherwise(0))
    scores = docs.select("doc_id", quality.quality_score(spark, quality.F.col("text"), model).alias("s"), quality.held_out(quality.F.col("doc_id")).alias("h")).collect()
    tested = [(r.s, r.doc_id % 4 != 0) for r in scores if r.h and r.doc_id < 1200]
    assert len(tested) > 150 and np.mean([(s >= quality.GOOD_FROM) == y for s, y in tested]) > 0.97
    assert all(0 <= r.s <= 1 for r in scores) and len(scores) == len(rows)
    again = quality.fit_model(docs, wrong)
    assert all((a == b).all() for a, b in zip(model.tables, again.tables))
    unlabelled = quality.fit_model(docs, labels.limit(0))
    assert unlabelled.scores(np.zeros((1, len(quality.FEATURES)))).tolist() == [0.5]
