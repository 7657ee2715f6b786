"""Pricing facts in GBP: the FX reason rules, conversion and the quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.operators.rates import BASE_CURRENCY, FeedSummary

# FX reasons, in the order their rules are tried (the first that holds wins).
FX_MISSING_CURRENCY = "fx_missing_currency"
FX_MISSING_INSTANT = "fx_missing_instant"
FX_UNKNOWN_CURRENCY = "fx_unknown_currency"
FX_OUT_OF_COVERAGE = "fx_out_of_coverage"
FX_NO_RATE_POINT = "fx_no_rate_point"
FX_REASONS = (FX_MISSING_CURRENCY, FX_MISSING_INSTANT, FX_UNKNOWN_CURRENCY, FX_OUT_OF_COVERAGE, FX_NO_RATE_POINT)

# Further quarantine reasons: a rate but no amount; priced but unresolvable downstream.
AMOUNT_MISSING = "amount_missing"
COMPANY_UNKNOWN = "company_unknown"
COUNTERPARTY_UNKNOWN = "counterparty_unknown"
FEE_UNATTACHED = "fee_unattached"
QUARANTINE_REASONS = FX_REASONS + (AMOUNT_MISSING, COMPANY_UNKNOWN, COUNTERPARTY_UNKNOWN, FEE_UNATTACHED)


def fx_reason(matched: DataFrame, feeds: FeedSummary) -> DataFrame:
    """Adds fx_rate_id, fx_rate and fx_quarantine_reason: a rate or one reason, never both.

    ``matched`` carries currency, instant_ms and the as-of match columns
    (match_rate_id, match_rate); those are dropped.
    """
    ccy, t = F.col("currency"), F.col("instant_ms")
    outside = F.lit(False)
    if feeds.coverage_from is not None:
        outside = outside | (t < F.lit(feeds.coverage_from))
    if feeds.coverage_till is not None:
        outside = outside | (t >= F.lit(feeds.coverage_till))
    if feeds.coverage_from is None and feeds.coverage_till is None:
        outside = F.lit(True)
    known = ccy.isin(list(feeds.known_currencies)) if feeds.known_currencies else F.lit(False)
    is_base = ccy == F.lit(BASE_CURRENCY)
    reason = (
        F.when(ccy.isNull(), F.lit(FX_MISSING_CURRENCY))
        .when(t.isNull(), F.lit(FX_MISSING_INSTANT))
        .when(is_base, F.lit(None))
        .when(~known, F.lit(FX_UNKNOWN_CURRENCY))
        .when(outside, F.lit(FX_OUT_OF_COVERAGE))
        .when(F.col("match_rate_id").isNull(), F.lit(FX_NO_RATE_POINT))
    )
    return (
        matched.withColumn("fx_quarantine_reason", reason.cast("string"))
        .withColumn(
            "fx_rate",
            F.when(F.col("fx_quarantine_reason").isNull(), F.when(is_base, F.lit(1.0)).otherwise(F.col("match_rate"))),
        )
        .withColumn(
            "fx_rate_id",
            F.when(F.col("fx_quarantine_reason").isNull() & ~is_base, F.col("match_rate_id")),
        )
        .drop("match_rate_id", "match_from_ms", "match_till_ms", "match_rate")
    )


def priced(reasoned: DataFrame) -> DataFrame:
    """Facts with a rate and an amount, with gbp_amount = amount × fx_rate (unrounded)."""
    return (
        reasoned.where(F.col("fx_quarantine_reason").isNull() & F.col("amount").isNotNull())
        .withColumn("gbp_amount", F.col("amount") * F.col("fx_rate"))
        .drop("fx_quarantine_reason")
    )


def quarantined(reasoned: DataFrame) -> DataFrame:
    """The complement of ``priced``: one reason per row, no rate columns."""
    reason = F.coalesce(F.col("fx_quarantine_reason"), F.when(F.col("amount").isNull(), F.lit(AMOUNT_MISSING)))
    return (
        reasoned.withColumn("quarantine_reason", reason)
        .where(F.col("quarantine_reason").isNotNull())
        .drop("fx_quarantine_reason", "fx_rate", "fx_rate_id")
    )
