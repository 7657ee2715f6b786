"""Laws that hold on the real input tables: conservation, reconciliation, slices adding up."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tideway.operators import views as vw
from tideway.plans import queries as q
from tideway.plans.build import Build


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_every_stage_conserves_rows(spark, root):
    rows = q.row_conservation(spark, root).collect()
    assert len(rows) == 12 and all(r["conserved"] for r in rows)


def test_measures_reconcile_and_graph_is_clean(spark, root):
    for r in q.measure_reconciliation(spark, root).collect():
        assert abs(r["facts"] - r["money_flow"]) <= 1e-3 and abs(r["facts"] - r["edge"]) <= 1e-3
        assert r["ok"] and r["strict_ok"] == (abs(r["unattached"]) <= 1e-3)
    assert all(r["violations"] == 0 for r in q.graph_integrity(spark, root).collect())
    assert all(r["ok"] for r in q.drill_reconciliation(spark, root).collect())


def test_rate_lineage_is_clean(spark, root):
    for r in q.rate_lineage_audit(spark, root).collect():
        assert (r["unknown_rate_id"], r["rate_mismatch"], r["instant_outside"], r["gbp_with_id"], r["neither"],
                r["both"]) == (0, 0, 0, 0, 0, 0)


def test_quarantine_plus_flows_equal_facts(spark, root):
    b = Build(spark, root)
    facts = dict(b.facts.groupBy("stream").count().collect())
    ledger = dict(q.quarantine_ledger(spark, root).groupBy("stream").agg(F.sum("rows")).collect())
    reached = {
        "deposit": b.resolved.where("stream = 'deposit'").count(),
        "withdrawal": b.resolved.where("stream = 'withdrawal'").count(),
        "fee": b.fee_attach.agg(F.sum("fee_count")).first()[0],
    }
    for stream, n in facts.items():
        assert ledger.get(stream, 0) + reached[stream] == n


def test_uncapped_star_keeps_every_arrow(spark, root):
    assert q.top_counterparts(spark, root, n=None).count() == q.star_edges(spark, root).count()


def test_group_months_equal_company_months(spark, root):
    s = q.monthly_series(spark, root)
    per_level = dict(s.groupBy("level").agg(F.sum("gbp_volume")).collect())
    assert math.isclose(per_level["group"], per_level["company"], rel_tol=1e-12)


def test_rollup_levels_add_up(spark, root):
    r = q.period_rollup(spark, root)
    totals = r.groupBy(F.col("year").isNull().alias("y"), F.col("month").isNull().alias("m")).agg(
        F.sum("gbp_volume").alias("v")).collect()
    vals = [t["v"] for t in totals]
    assert len(vals) == 3 and all(math.isclose(v, vals[0], rel_tol=1e-12) for v in vals)


def test_labels_cover_every_arrow_and_node(spark, root):
    labels = q.graph_labels(spark, root)
    kinds = dict(labels.groupBy("item_kind").count().collect())
    assert kinds["edge"] == q.top_counterparts(spark, root).count()
    assert kinds["node"] == q.star_nodes(spark, root).count()
    focal = labels.where("item_kind = 'node' AND item_id = focal_group_id").first()["text"]
    assert " — focal group\nInflow £" in focal and "Drill level — " in focal


def test_one_focal_node_per_star(spark, root):
    nodes = q.star_nodes(spark, root)
    per = nodes.groupBy("focal_group_id").agg(F.count_if("is_focal").alias("f")).collect()
    assert all(r["f"] == 1 for r in per)


def test_money_format_rounds_half_to_even(spark):
    from tideway.functions.labels import pounds

    df = spark.createDataFrame([(2.5,), (3.5,), (1234567.49,)], "v double")
    assert [r[0] for r in df.select(pounds("v")).collect()] == ["£2", "£4", "£1,234,567"]


def test_views_reject_two_periods():
    with pytest.raises(ValueError):
        vw.period_filter("2025-10", 2025)
