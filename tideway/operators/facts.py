"""Fact preparation: replay removal, direction tagging and settlement instants.

Transactions come from two sheets (deposits and withdrawals) whose columns are
in different orders; a transaction id is unique only within its sheet. Fees
come from one sheet keyed by fee id. Rows of one sheet that share a key are
replays: the earliest landed row counts, and differing rows that tie on that
earliest landing make the job fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.columns import day_epoch_ms, fail_when, month_start, naive_epoch_ms, time_of_day_ms

TRANSACTION_STREAMS = (
    # stream, sheet, txn_type, direction, source tag used in provenance
    ("deposit", "deposits", "Deposit", "inflow", "deposits"),
    ("withdrawal", "withdrawals", "Withdrawal", "outflow", "withdrawals"),
)

TXN_TYPE_OF_STREAM = {s: t for s, _, t, _, _ in TRANSACTION_STREAMS}
STREAM_OF_TXN_TYPE = {t: s for s, _, t, _, _ in TRANSACTION_STREAMS}


def keep_first_landed(df: DataFrame, keys: list[str], what: str, keep: list[str] | None = None) -> DataFrame:
    """One row per key: the earliest landed row, with columns ``keys``, ``keep`` and landed_at.

    Replays are exact copies landed later, so any row among equal earliest
    landings may be kept; a row differing in any column of ``df`` and landing at
    that same instant fails the job. Rows are compared through a 64-bit
    fingerprint of all their values, taken before the shuffle, so only the kept
    columns travel and the sort inside each key is on (landed_at, fingerprint).
    One shuffle on the key (keys are near-unique, so no hot key).
    """
    rest = [c for c in df.columns if c not in keys and c != "landed_at"]
    fingerprint = F.xxhash64(*[F.col(c) for c in rest]) if rest else F.lit(0)
    kept = rest if keep is None else [c for c in keep if c not in keys and c != "landed_at"]
    df = df.select(*keys, "landed_at", *kept, fingerprint.alias("_fp"))
    ordered = Window.partitionBy(*keys).orderBy(F.col("landed_at").asc_nulls_last(), F.col("_fp"))
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        df.withColumn("_row", F.row_number().over(ordered))
        .withColumn("_first_landed", F.min("landed_at").over(whole))
        .withColumn("_first_fp", F.first("_fp").over(whole))
    )
    ranked = ranked.withColumn(
        "_conflict",
        F.max(
            ((F.col("landed_at") == F.col("_first_landed")) & (F.col("_fp") != F.col("_first_fp"))).cast("int")
        ).over(whole),
    )
    first = ranked.where(F.col("_row") == 1)
    key_text = F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    first = fail_when(
        first,
        F.col("_conflict") == 1,
        F.concat(F.lit(f"differing {what} rows share the earliest landed_at for key "), key_text),
    )
    return first.drop("_fp", "_row", "_first_landed", "_first_fp", "_conflict")


def stacked_transactions(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Both sheets' raw rows, aligned by column name, tagged with stream, txn_type and direction."""
    parts = []
    for (stream, _, txn_type, direction, _), sheet in zip(TRANSACTION_STREAMS, (deposits, withdrawals)):
        parts.append(
            sheet.select(
                F.lit(stream).alias("stream"),
                F.lit(txn_type).alias("txn_type"),
                F.lit(direction).alias("direction"),
                *[F.col(c) for c in sheet.columns],
            )
        )
    return parts[0].unionByName(parts[1])


def transactions(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """One row per transaction (stream, transaction_id), replays removed, with instant and month.

    Columns: stream, txn_type, direction, transaction_id, dc_id, counterparty_id, tx_date (date),
    tx_time, tx_currency, tx_value_ccy, month, instant_ms, landed_at.
    """
    stacked = stacked_transactions(deposits, withdrawals)
    needed = ["txn_type", "direction", "deal_id_dc_id", "counterparty", "tx_date", "tx_time", "tx_currency",
              "tx_value_ccy"]
    first = keep_first_landed(stacked, ["stream", "transaction_id"], "transaction", keep=needed)
    first = first.withColumnRenamed("deal_id_dc_id", "dc_id").withColumnRenamed("counterparty", "counterparty_id")
    return first.select(
        "stream",
        "txn_type",
        "direction",
        "transaction_id",
        "dc_id",
        "counterparty_id",
        F.col("tx_date").cast("date").alias("tx_date"),
        "tx_time",
        "tx_currency",
        "tx_value_ccy",
        month_start("tx_date").alias("month"),
        (day_epoch_ms("tx_date") + time_of_day_ms("tx_time")).alias("instant_ms"),
        "landed_at",
    )


def fees(fee_sheet: DataFrame) -> DataFrame:
    """One row per fee_id, replays removed, with its instant (the fee date itself, read as UTC)."""
    cols = ["fee_id", "fee_type", "fee_date", "fee_detail", "fee_amount_ccy", "fee_currency", "link_id", "landed_at"]
    first = keep_first_landed(fee_sheet.select(*cols), ["fee_id"], "fee")
    return first.withColumn("instant_ms", naive_epoch_ms("fee_date"))


def facts(txns: DataFrame, fee_facts: DataFrame) -> DataFrame:
    """Transactions and fees as one fact set for pricing.

    Columns: stream, fact_id, txn_type, link_id, currency, amount, instant_ms, month,
    direction, dc_id, counterparty_id. ``month`` is null for fees (a fee reports in its
    transaction's month); direction, dc_id and counterparty_id are null for fees.
    """
    t = txns.select(
        "stream",
        F.col("transaction_id").alias("fact_id"),
        "txn_type",
        F.lit(None).cast("string").alias("link_id"),
        F.col("tx_currency").alias("currency"),
        F.col("tx_value_ccy").alias("amount"),
        "instant_ms",
        "month",
        "direction",
        "dc_id",
        "counterparty_id",
    )
    f = fee_facts.select(
        F.lit("fee").alias("stream"),
        F.col("fee_id").alias("fact_id"),
        F.col("fee_type").alias("txn_type"),
        "link_id",
        F.col("fee_currency").alias("currency"),
        F.col("fee_amount_ccy").alias("amount"),
        "instant_ms",
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("string").alias("direction"),
        F.lit(None).cast("bigint").alias("dc_id"),
        F.lit(None).cast("string").alias("counterparty_id"),
    )
    return t.unionByName(f)
