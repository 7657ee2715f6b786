"""Replay removal and settlement instants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tables import fee, txn, write_inputs
from tideway.plans.build import Build

DAY = dt.date(2025, 7, 1)
MIDNIGHT_MS = 1751328000000


def test_replays_keep_the_earliest_landing(spark):
    root = write_inputs(spark, {"deposits": [
        txn("T1", 1, "CP1", DAY, "00:00:01", "GBP", 5.0, landed=dt.datetime(2025, 7, 3)),
        txn("T1", 1, "CP1", DAY, "00:00:01", "GBP", 5.0, landed=dt.datetime(2025, 7, 2)),
        txn("T1", 1, "CP1", DAY, "00:00:01", "GBP", 5.0, landed=dt.datetime(2025, 7, 2)),
    ], "withdrawals": [txn("T1", 1, "CP1", DAY, "00:00:02", "GBP", 6.0)]})
    rows = Build(spark, root).transactions.collect()
    assert sorted((r["stream"], r["landed_at"]) for r in rows) == [
        ("deposit", dt.datetime(2025, 7, 2)), ("withdrawal", dt.datetime(2025, 7, 1))]


def test_differing_rows_tied_on_first_landing_fail(spark):
    root = write_inputs(spark, {"fees": [
        fee("F1", "T1", "Deposit", 5, "GBP", 1.0), fee("F1", "T1", "Deposit", 5, "GBP", None)]})
    with pytest.raises(PySparkException, match="differing fee rows"):
        Build(spark, root).fees.collect()


@pytest.mark.parametrize("text, ms", [
    ("00:00:00", 0), ("12:11:03", 43863000), ("12:11:03.5", 43863500), ("12:11:03.05", 43863050),
    ("23:59:59.999", 86399999), ("24:00:00", None), ("7:00:00", None), ("12:11", None), (None, None),
])
def test_transaction_instant_is_day_plus_time(spark, text, ms):
    root = write_inputs(spark, {"deposits": [txn("T1", 1, "CP1", DAY, text, "GBP", 5.0)]})
    got = Build(spark, root).facts.collect()[0]["instant_ms"]
    assert got == (None if ms is None else MIDNIGHT_MS + ms)


def test_fee_instant_is_its_own_timestamp(spark):
    root = write_inputs(spark, {"fees": [fee("F1", "T1", "Deposit", MIDNIGHT_MS + 1234, "GBP", 1.0)]})
    assert Build(spark, root).facts.collect()[0]["instant_ms"] == MIDNIGHT_MS + 1234


def test_difference_in_any_column_counts(spark):
    root = write_inputs(spark, {"deposits": [
        txn("T1", 1, "CP1", DAY, "00:00:01", "GBP", 5.0, scheme="SEPA"),
        txn("T1", 1, "CP1", DAY, "00:00:01", "GBP", 5.0, scheme="ACH"),
    ]})
    with pytest.raises(PySparkException, match="differing transaction rows"):
        Build(spark, root).money_flow.collect()
