"""Star views, rankings and labels on a small network built here (all amounts in GBP)."""

from __future__ import annotations

import datetime as dt

import pytest

from tables import txn, write_inputs
from tideway.plans import queries as q

DAY = dt.date(2025, 10, 3)


@pytest.fixture(scope="module")
def root(spark):
    companies = [
        {"dcId": "10", "registration": {"legalName": "Made-up One Ltd"},
         "relationships": {"parentGroup": {"value": "G1"}}, "export_id": 0},
        {"dcId": "20", "registration": {"legalName": "Made-up Two Ltd"},
         "relationships": {"parentGroup": {"value": "G1"}}, "export_id": 0},
    ]
    groups = [{"groupId": g, "profile": {"displayName": f"Group {g}"}, "export_id": 1} for g in ("G1", "G2")]
    cps = [{"cp_id": "A", "cp_name": "Alpha", "group_id": "G2"}, {"cp_id": "B", "cp_name": "Beta"},
           {"cp_id": "S", "cp_name": "Sister", "group_id": "G1"}]
    deposits = [txn("D1", 10, "A", DAY, "10:00:00", "GBP", 100.0), txn("D2", 10, "B", DAY, "10:00:00", "GBP", 100.0)]
    withdrawals = [txn("W1", 20, "S", DAY, "11:00:00", "GBP", 50.0)]
    return write_inputs(spark, {"companies": companies, "corporate_groups": groups, "counterparties": cps,
                                "deposits": deposits, "withdrawals": withdrawals})


def test_top_counterparts_ties_and_self_loop(spark, root):
    ranks = {r["counterpart_id"]: r["cp_rank"] for r in q.top_counterparts(spark, root, n=None).collect()}
    assert ranks == {"B": 1, "G2": 2, "G1": 3}
    assert {r["counterpart_id"] for r in q.top_counterparts(spark, root, n=1).collect()} == {"B"}


def test_edges_orientation_and_labels(spark, root):
    edges = {(r["source_node_id"], r["target_node_id"], r["direction"]) for r in q.graph_edges(spark, root).collect()}
    assert edges == {("G2", "G1", "inflow"), ("B", "G1", "inflow"), ("G1", "G1", "outflow")}
    labels = {(r["item_kind"], r["item_id"]): r["text"] for r in q.graph_labels(spark, root).collect()}
    assert labels[("edge", "B|G1|inflow|B")] == "£100 · 1 txns · £0 fee"
    assert labels[("node", "G1")] == "\n".join([
        "Group G1 — focal group", "Inflow £200 · Outflow £50", "Drill level — 2 direct companies transacted:",
        "• Made-up One Ltd: £200 (2 txns)", "• Made-up Two Ltd: £50 (1 txns)"])
    assert labels[("node", "B")] == "\n".join([
        "Beta — standalone counterpart (leaf — no sub-entities)", "Inflow £100 · Outflow £0", "1 txns · £0 fee"])
