"""One account of every transaction and fee: where it counts in the money flow, or why it does not.

Each fact is looked at once: its price, its place in the network and, for a fee, its transaction's
place. Everything that is kept or held back can be read off this table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.facts import TRANSACTION_STREAMS
from tideway.operators.flows import FLOW_KEYS
from tideway.operators.pricing import FEE_UNATTACHED

KEPT, QUARANTINED = "kept", "quarantined"
LEDGER_COLUMNS = ("stream", "fact_id", "outcome", "reason", "replays", "fx_rate_id", "gbp_amount", *FLOW_KEYS)


def replays(deposits: DataFrame, withdrawals: DataFrame, fees: DataFrame) -> DataFrame:
    """``stream, fact_id, replays`` of the facts that were delivered more than once."""
    sheets = [(stream, sheet, "transaction_id") for (stream, *_), sheet in zip(TRANSACTION_STREAMS, (deposits, withdrawals))] + [("fee", fees, "fee_id")]
    rows = reduce(DataFrame.unionByName, [sheet.select(F.lit(stream).alias("stream"), F.col(key).alias("fact_id")) for stream, sheet, key in sheets])
    return rows.groupBy("stream", "fact_id").agg((F.count(F.lit(1)) - 1).alias("replays")).where("replays > 0")


def fact_ledger(quarantined: DataFrame, resolution: DataFrame, priced_fees: DataFrame, again: DataFrame) -> DataFrame:
    """One row per fact with its outcome, reason, replays, rate, value and money-flow row.

    ``quarantined`` has no price; ``resolution`` holds every priced transaction with its place in the
    network or a reason; a priced fee goes where its transaction does; ``again`` counts replays.
    """
    unpriced = quarantined.select("stream", "fact_id", F.col("quarantine_reason").alias("reason"))
    place = [F.when(F.isnull("resolve_reason"), F.col(k)).alias(k) for k in FLOW_KEYS]
    priced = ("stream", "fact_id", "fx_rate_id", "gbp_amount")
    txns = resolution.select(*priced, F.col("resolve_reason").alias("reason"), *place)
    homes = resolution.where("resolve_reason is null").select("txn_type", F.col("fact_id").alias("link_id"), F.lit(True).alias("found"), *FLOW_KEYS)
    fees = priced_fees.drop(*FLOW_KEYS).join(homes, ["txn_type", "link_id"], "left").select(
        *priced, F.when(F.isnull("found"), F.lit(FEE_UNATTACHED)).alias("reason"), *FLOW_KEYS)
    every = txns.unionByName(fees).unionByName(unpriced, allowMissingColumns=True)
    told = every.join(again.withColumnsRenamed({"stream": "_s", "fact_id": "_id"}),
                      (F.col("stream") == F.col("_s")) & F.col("fact_id").eqNullSafe(F.col("_id")), "left")
    return told.withColumns({
        "outcome": F.when(F.isnull("reason"), F.lit(KEPT)).otherwise(F.lit(QUARANTINED)),
        "replays": F.coalesce("replays", F.lit(0)).cast("long"),
    }).select(*LEDGER_COLUMNS)
