"""The warehouse build: layers written, reruns idempotent, a month repaired alone."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from tables import fee, small_world
from tideway.operators import quality as qa
from tideway.operators.quality import CheckFailed
from tideway.operators.views import checked_drill
from tideway.plans import queries as q
from tideway.plans.build import Build
from tideway.plans.warehouse import build_warehouse, repair_month, strict_build
from tideway.sources.stored import Store


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def table_rows(spark, out, name):
    df = Store(spark, out).table(name)
    return rows_of_spark(df, sorted(df.columns))


LAYERS = ["raw/transactions", "live/fees", "core/fx_reason", "shape/priced", "shape/quarantine",
          "data_mart/money_flow", "curated/node", "curated/edge", "report/stage_report"]


def test_build_twice_repair_once(spark, root):
    out = tempfile.mkdtemp(prefix="tideway-warehouse-")
    edges = build_warehouse(spark, root, out)
    assert diff(rows_of_spark(edges), rows_of_spark(q.graph_edges(spark, root), edges.columns)) == []
    first = {name: table_rows(spark, out, name) for name in LAYERS}
    build_warehouse(spark, root, out)
    for name in LAYERS:
        assert diff(table_rows(spark, out, name), first[name]) == [], name
    assert all(r["conserved"] for r in Store(spark, out).table("report/stage_report").collect())

    repaired = repair_month(spark, root, out, "2025-11")
    want = q.money_flow(spark, root).where(F.col("month") == "2025-11-01")
    assert diff(rows_of_spark(repaired), rows_of_spark(want, repaired.columns)) == []
    repair_month(spark, root, out, "2025-11")
    for name in LAYERS:
        assert diff(table_rows(spark, out, name), first[name]) == [], name


def test_a_strict_build_lists_what_it_rejects_and_publishes_no_network(spark, root):
    out = tempfile.mkdtemp(prefix="tideway-warehouse-")
    rejected = strict_build(spark, root, out)
    assert rejected.columns == ["stream", "fact_id", "reason", "gbp_amount"]
    held = q.quarantine_ledger(spark, root).where(F.col("reason").isin("company_unknown", "counterparty_unknown", "fee_unattached"))
    count = lambda df, n: sorted((r.stream, r.reason, r.n) for r in df.groupBy("stream", "reason").agg(n.alias("n")).collect())
    found = count(rejected, F.count(F.lit(1)))
    assert found and found == count(held, F.sum("rows"))
    assert "curated/edge" not in Store(spark, out)


def test_a_build_that_fails_leaves_the_last_one(spark):
    root, out = small_world(spark), tempfile.mkdtemp(prefix="tideway-warehouse-")
    assert build_warehouse(spark, root, out).count() == 2
    assert strict_build(spark, root, out).count() == 0
    before = {name: table_rows(spark, out, name) for name in LAYERS}
    unnamed = small_world(spark, corporate_groups=[])  # its edges end at a group that no table names
    with pytest.raises(CheckFailed, match="endpoint_without_node"):
        build_warehouse(spark, unnamed, out)
    unlinked = small_world(spark, fees=[fee("F1", "gone", "Deposit", 1_754_042_400_000, "GBP", 2.0)])
    assert [tuple(r) for r in strict_build(spark, unlinked, out).collect()] == [("fee", "F1", "fee_unattached", 2.0)]
    assert {name: table_rows(spark, out, name) for name in LAYERS} == before


def test_pricing_reads_the_facts_once(spark):
    plan = Build(spark, small_world(spark)).reasoned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [fee_id") == 1


def test_a_repair_prices_its_month_once_for_all_tables(spark, monkeypatch):
    root, out = small_world(spark), tempfile.mkdtemp(prefix="tideway-warehouse-")
    build_warehouse(spark, root, out)
    read, replace = {}, Store.replace

    def watched(store, name, df, *rest):
        read[name] = [f for f in df.inputFiles() if "rate_" in f]
        return replace(store, name, df, *rest)

    monkeypatch.setattr(Store, "replace", watched)
    assert repair_month(spark, root, out, "2025-08").count() == 2
    assert len(read) == 6 and not any(read.values())


def test_each_check_notices_lost_and_doubled_rows(spark):
    root = small_world(spark)

    stages = ("reasoned", "priced", "resolution", "money_flow", "edges", "nodes")
    base = Build(spark, root, materialize=stages)
    stored = {name: getattr(base, name) for name in stages}

    def build(**changes):
        b = Build(spark, root)
        for name, table in stored.items():
            b.provide(name, table)
        for name, change in changes.items():
            b.provide(name, change(getattr(b, name)))
        return b

    less, twice = (lambda df: df.limit(0)), (lambda df: df.unionByName(df))
    broken = lambda b: {r.stage for r in qa.row_conservation(b).where("not conserved").collect()}
    unequal = lambda b: {r.measure for r in qa.measure_reconciliation(b).where("not ok").collect()}
    assert broken(build()) == unequal(build()) == set()
    for change in (less, twice):
        # Each of these tables is compared with another one, so all may be changed at once.
        assert broken(build(reasoned=change, fee_attach=change, entities=change, edges=change)) == {
            *(f"{what}_{stream}" for what in ("dedup", "price") for stream in ("deposit", "withdrawal", "fee")),
            "attach", "entity_group", "entity_company", "entity_counterparty", "edge"}
        assert "resolve" in broken(build(resolution=change))
        assert unequal(build(edges=change)) == {"txn_count", "gbp_volume", "gbp_fee_revenue"}
    b = build()
    count = lambda nodes, edges: {r.check: r.violations for r in qa.graph_integrity(nodes, edges, b.entities).collect() if r.violations}
    turned = b.edges.withColumn("source_node_id", F.col("target_node_id"))
    assert count(b.nodes, b.edges) == {}
    assert count(less(b.nodes), b.edges) == {"endpoint_without_node": 2} and count(twice(b.nodes), b.edges) == {"duplicate_node": 2}
    assert count(b.nodes, less(b.edges)) == {"node_without_edge": 2} and count(b.nodes, turned)["wrong_orientation"] == 2
    assert count(b.nodes, b.edges.withColumn("focal_company_name", F.lit(None).cast("string"))) == {"edge_without_company_name": 2}


def test_a_company_shared_with_another_group_stops_the_drill(spark):
    edges = Build(spark, small_world(spark)).edges
    assert checked_drill(edges, "g").count() == 1
    shared = edges.unionByName(edges.withColumn("focal_group_id", F.lit("other")))
    with pytest.raises(CheckFailed, match="shared_companies"):
        checked_drill(shared, "g")
