"""Writes small input tables, built row by row in a test, to a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tideway.sources.inputs import INPUT_NAMES, schema_of

GBP_EUR_FEED = {
    "base": "GBP",
    "coverage": {"fromEpochMs": 0, "tillEpochMs": 1000},
    "currencyCount": 1,
    "direction": "GBP per unit of currency",
    "rowCount": 0,
    "tuple": {"fieldOrder": ["rateId", "validFromEpochMs", "validTillEpochMs", "rateStr", "rateMantissaE10"]},
}


def write_inputs(spark, tables: dict[str, list[dict]], root: str | None = None) -> str:
    """Write each input (rows as dicts; missing tables empty) as Parquet; return the folder."""
    root = root or tempfile.mkdtemp(prefix="tideway-test-")
    for name in INPUT_NAMES:
        schema = schema_of(name)
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def point(rate_id, start, end, rate, order=("rateId", "validFromEpochMs", "validTillEpochMs", "rateStr",
                                             "rateMantissaE10")):
    values = {"rateId": str(rate_id), "validFromEpochMs": str(start), "validTillEpochMs": str(end),
              "rateStr": str(rate), "rateMantissaE10": str(int(round(float(str(rate).strip(' "')) * 1e10)))}
    return [values[f] for f in order]


def feed(feed_id: int, keys: list[str], cover=(0, 1000), order=None) -> dict:
    meta = dict(GBP_EUR_FEED)
    meta["coverage"] = {"fromEpochMs": cover[0], "tillEpochMs": cover[1]}
    if order:
        meta["tuple"] = {"fieldOrder": list(order)}
    meta["currencyCount"] = len(keys)
    return {"feed_id": feed_id, "meta": meta, "series_keys": keys}


def fee(fee_id, link_id, fee_type, instant_ms, currency, amount, landed=dt.datetime(2025, 7, 1)):
    return {
        "fee_id": fee_id, "fee_type": fee_type,
        "fee_date": dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=instant_ms),
        "fee_detail": "made-up fee for a test", "fee_amount_ccy": amount, "fee_currency": currency,
        "link_id": link_id, "landed_at": landed,
    }


def txn(tid, dc, cp, day: dt.date, time_text, currency, amount, landed=dt.datetime(2025, 7, 1), **extra):
    row = {
        "operator_entity": "Operator Test Ltd", "transaction_type": "test", "deal_id_dc_id": dc,
        "account_id": "AC-1", "transaction_id": tid, "tx_date": dt.datetime(day.year, day.month, day.day),
        "tx_time": time_text, "tx_currency": currency, "tx_value_ccy": amount, "counterparty": cp,
        "tx_month": "n/a", "scheme": "SEPA", "landed_at": landed,
    }
    row.update(extra)
    return row


def small_world(spark, **more):
    """One deposit of a known company and counterparty, with one fee, all in the base currency; made up for the test."""
    day = dt.date(2025, 8, 1)
    tables = {
        "deposits": [txn("D1", 7, "cp", day, "10:00:00", "GBP", 50.0)], "withdrawals": [txn("W1", 7, "cp", day, "11:00:00", "GBP", 20.0)],
        "fees": [fee("F1", "D1", "Deposit", 1_754_042_400_000, "GBP", 2.0)],
        "companies": [{"dcId": "7", "export_id": 1, "registration": {"legalName": "Made Up Ltd"}, "relationships": {"parentGroup": {"value": "g", "role": "parent"}}}],
        "corporate_groups": [{"groupId": "g", "export_id": 2, "profile": {"displayName": "Made Up"}}],
        "counterparties": [{"cp_id": "cp", "cp_name": "Someone"}], "rate_feeds": [feed(1, ["EUR"])],
    }
    return write_inputs(spark, tables | more)
