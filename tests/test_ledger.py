"""The account of every fact, and views that compare months and groups, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from tables import fee, small_world, txn
from tideway.operators import views as vw
from tideway.plans import queries as q

JULY, AUGUST, SEPTEMBER, OCTOBER, NOVEMBER = (dt.date(2025, m, 1) for m in range(7, 12))
AUGUST_MS = 1_754_042_400_000


def test_every_fact_is_accounted_for(spark):
    later = dt.datetime(2025, 12, 1)
    deposit = lambda name, company=7, other="cp", amount=50.0, **more: txn(name, company, other, AUGUST, "10:00:00", "GBP", amount, **more)
    root = small_world(
        spark, deposits=[deposit("D1"), deposit("D1", landed=later), deposit("D2", company=8), deposit("D3", other="?"), deposit("D4", amount=None)],
        fees=[fee("F1", "D1", "Deposit", AUGUST_MS, "GBP", 2.0), fee("F2", "D1", "Withdrawal", AUGUST_MS, "GBP", 3.0),
              fee("F3", "D2", "Deposit", AUGUST_MS, "GBP", 4.0), fee("F4", "D1", "Deposit", AUGUST_MS, None, 5.0)])
    got = {(r.stream, r.fact_id): tuple(r)[2:] for r in q.fact_ledger(spark, root).collect()}
    nowhere = (None,) * 5
    assert got == {
        ("deposit", "D1"): ("kept", None, 1, None, 50.0, "g", "7", "cp", "inflow", AUGUST),
        ("deposit", "D2"): ("quarantined", "company_unknown", 0, None, 50.0, *nowhere),
        ("deposit", "D3"): ("quarantined", "counterparty_unknown", 0, None, 50.0, *nowhere),
        ("deposit", "D4"): ("quarantined", "amount_missing", 0, None, None, *nowhere),
        ("withdrawal", "W1"): ("kept", None, 0, None, 20.0, "g", "7", "cp", "outflow", AUGUST),
        ("fee", "F1"): ("kept", None, 0, None, 2.0, "g", "7", "cp", "inflow", AUGUST),
        ("fee", "F2"): ("quarantined", "fee_unattached", 0, None, 3.0, *nowhere),
        ("fee", "F3"): ("quarantined", "fee_unattached", 0, None, 4.0, *nowhere),
        ("fee", "F4"): ("quarantined", "fx_missing_currency", 0, None, None, *nowhere),
    }


def test_relationships_come_go_and_return(spark):
    rows = [("g", "a", JULY, 5.0), ("g", "a", JULY, 1.0), ("g", "a", AUGUST, 2.0), ("g", "a", NOVEMBER, 3.0), ("g", None, OCTOBER, 0.0), (None, "b", NOVEMBER, 4.0)]
    flows = spark.createDataFrame(rows, "focal_group_id string, counterpart_id string, month date, gbp_volume double")
    got = {tuple(r) for r in vw.relationship_changes(flows).collect()}
    assert got == {
        ("g", "a", JULY, "new", 6.0, 0.0), ("g", "a", AUGUST, "kept", 2.0, 6.0), ("g", "a", SEPTEMBER, "lost", 0.0, 2.0), ("g", "a", NOVEMBER, "returned", 3.0, 0.0),
        ("g", None, OCTOBER, "new", 0.0, 0.0), ("g", None, NOVEMBER, "lost", 0.0, 0.0), (None, "b", NOVEMBER, "new", 4.0, 0.0)}
    assert vw.relationship_changes(flows.limit(0)).count() == 0


def test_both_sides_of_a_transfer_are_compared(spark):
    rows = [("p", "r", "outflow", JULY, 10.0, 2), ("p", "r", "outflow", JULY, 1.0, 1), ("p", "r", "inflow", JULY, 9.0, 3), ("r", "p", "inflow", JULY, 4.0, 1),
            ("p", "p", "outflow", AUGUST, 7.0, 1)]
    edges = spark.createDataFrame(rows, "source_node_id string, target_node_id string, direction string, month date, gbp_volume double, txn_count long")
    assert {tuple(r) for r in vw.intergroup_books(edges).collect()} == {
        ("p", "r", JULY, 11.0, 3, 9.0, 3, 2.0), ("r", "p", JULY, 0.0, 0, 4.0, 1, -4.0), ("p", "p", AUGUST, 7.0, 1, 0.0, 0, 7.0)}
