"""The as-of rate match and the FX reason rules, on small tables built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tables import feed, fee, point, write_inputs
from tideway.plans.build import Build


def reasons(spark, points: dict[str, list], fees_rows: list[dict], feeds=None):
    """fx_reason rows by fact id for fees priced against the given EUR points."""
    rate_points = []
    for ccy, pts in points.items():
        for ordinal, (feed_id, p) in enumerate(pts):
            rate_points.append({"currency": ccy, "feed_id": feed_id, "ordinal": ordinal, "point": p})
    feeds = feeds or [feed(0, sorted(points))]
    root = write_inputs(spark, {"fees": fees_rows, "rate_points": rate_points, "rate_feeds": feeds})
    rows = Build(spark, root).reasoned.where(F.col("stream") == "fee").collect()
    return {r["fact_id"]: (r["fx_rate"], r["fx_rate_id"], r["fx_quarantine_reason"]) for r in rows}


# Swedish kronor on a made-up day: a long point (11) that a short one (12) interrupts, a pause, two
# points that start together (13, 14) and one that starts with them in a later feed (15).
KRONOR = [(0, point(13, 6_000, 9_000, "0.073")), (0, point(11, 1_000, 4_500, "0.071")), (0, point(12, 2_000, 2_600, "0.072")),
          (0, point(14, 6_000, 8_000, "0.074")), (1, point(15, 6_000, 7_000, "0.075"))]
FEEDS = [feed(0, ["SEK"], cover=(500, 8_500)), feed(1, ["SEK"], cover=(2_000, 9_500))]


def test_each_instant_of_a_day(spark):
    expected = {
        499: "fx_out_of_coverage", 500: "fx_no_rate_point", 999: "fx_no_rate_point", 1_000: 11, 1_999: 11, 2_000: 12, 2_599: 12,
        2_600: "fx_no_rate_point",  # the long point still runs, but a later one has started since
        4_400: "fx_no_rate_point", 6_000: 15, 6_999: 15, 7_000: "fx_no_rate_point", 9_499: "fx_no_rate_point", 9_500: "fx_out_of_coverage"}
    got = reasons(spark, {"SEK": KRONOR}, [fee(f"at {t}", "none", "Withdrawal", t, "SEK", 20.0) for t in expected], feeds=FEEDS)
    assert {t: got[f"at {t}"][2] or got[f"at {t}"][1] for t in expected} == expected


def test_amounts_are_converted_and_pounds_need_no_rate(spark):
    root = write_inputs(spark, {
        "fees": [fee("crowns", "none", "Withdrawal", 2_100, "SEK", 250.0), fee("pounds", "none", "Withdrawal", 99_000, "GBP", 3.5)],
        "rate_points": [{"currency": "SEK", "feed_id": f, "ordinal": k, "point": p} for k, (f, p) in enumerate(KRONOR)],
        "rate_feeds": FEEDS})
    got = {r["fact_id"]: (r["fx_rate_id"], r["fx_rate"], round(r["gbp_amount"], 9)) for r in Build(spark, root).priced.collect()}
    assert got == {"crowns": (12, 0.072, 18.0), "pounds": (None, 1.0, 3.5)}


def test_points_of_a_currency_that_no_feed_declares_are_matched(spark):
    root = write_inputs(spark, {
        "fees": [fee("f", "none", "Withdrawal", 2_100, "SEK", 250.0)],
        "rate_points": [{"currency": "SEK", "feed_id": f, "ordinal": k, "point": p} for k, (f, p) in enumerate(KRONOR)],
        "rate_feeds": [feed(0, ["EUR"]), feed(1, [])]})
    assert [r["match_rate_id"] for r in Build(spark, root).matched.collect()] == [12]


def test_unknown_and_empty_series(spark):
    pts = {"EUR": [(0, point(1, 0, 1000, 1))], "BGN": []}
    rows = [fee("F1", "T", "Deposit", 10, "XYZ", None), fee("F2", "T", "Deposit", 10, "BGN", 1.0),
            fee("F3", "T", "Deposit", 10, "eur", 1.0), fee("F4", "T", "Deposit", 10, None, 1.0)]
    got = reasons(spark, pts, rows, feeds=[feed(0, ["BGN", "EUR"])])
    assert got["F1"][2] == "fx_unknown_currency"
    assert got["F2"][2] == "fx_no_rate_point"
    assert got["F3"][2] == "fx_unknown_currency"
    assert got["F4"][2] == "fx_missing_currency"


def test_permuted_field_order_gives_same_rates(spark):
    order = ("rateStr", "validTillEpochMs", "rateMantissaE10", "rateId", "validFromEpochMs")
    pts = {"EUR": [(0, point(7, 100, 200, ' "1.25"', order=order))]}
    got = reasons(spark, pts, [fee("F1", "T", "Deposit", 150, "EUR", 1.0)],
                  feeds=[feed(0, ["EUR"], order=order)])
    assert got["F1"][:2] == (1.25, 7)


def brute_force(points, ccy, t):
    """The rule stated directly: greatest start ≤ t (ties: greater feed, ordinal), matched if t < its end."""
    cands = [p for p in points if p["ccy"] == ccy and p["from"] <= t]
    if not cands:
        return None
    best = max(cands, key=lambda p: (p["from"], p["feed"], p["ordinal"]))
    return best["id"] if t < best["till"] else None


@pytest.mark.parametrize("seed", [1, 2])
def test_random_points_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    points, rate_points = [], []
    next_id = 1
    for ccy in ("EUR", "USD"):
        for ordinal in range(60):
            start = rnd.randrange(0, 5000)
            if rnd.random() < 0.15 and points:
                start = rnd.choice(points)["from"]
            till = start + rnd.choice([1, 5, 50, 200, 900])
            feed_id = rnd.choice([0, 1])
            points.append({"ccy": ccy, "from": start, "till": till, "feed": feed_id, "ordinal": ordinal,
                           "id": next_id})
            rate_points.append({"currency": ccy, "feed_id": feed_id, "ordinal": ordinal,
                                "point": point(next_id, start, till, "1.0")})
            next_id += 1
    fees_rows = []
    expected = {}
    for i in range(400):
        ccy, t = rnd.choice(["EUR", "USD"]), rnd.randrange(-50, 6000)
        fees_rows.append(fee(f"F{i}", "T", "Deposit", t, ccy, 1.0))
        expected[f"F{i}"] = brute_force(points, ccy, t)
    root = write_inputs(spark, {
        "fees": fees_rows, "rate_points": rate_points,
        "rate_feeds": [feed(0, ["EUR", "USD"], cover=(-100, 10_000)), feed(1, ["EUR", "USD"], cover=(-100, 10_000))],
    })
    got = {r["fact_id"]: r["match_rate_id"] for r in Build(spark, root).matched.collect()}
    assert got == expected
