"""Resolution of priced transactions to the network, fee attachment and the money-flow fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.columns import sorted_set
from tideway.operators.entities import SRC_COMPANIES, SRC_COUNTERPARTY, SRC_GROUPS
from tideway.operators.pricing import COMPANY_UNKNOWN, COUNTERPARTY_UNKNOWN

SRC_FEES = "fees"
SRC_OF_DIRECTION = {"inflow": "deposits", "outflow": "withdrawals"}

FLOW_KEYS = ["focal_group_id", "focal_company_id", "counterpart_id", "direction", "month"]


def company_keys(companies: DataFrame) -> DataFrame:
    """Companies keyed by dcId read as an integer: focal_company_id, focal_group_id.

    Should two dcId texts read as the same integer, the smallest text is kept so a
    join never adds rows.
    """
    keyed = companies.select(
        F.col("dcId").try_cast("bigint").alias("company_key"),
        F.col("dcId").alias("focal_company_id"),
        F.col("relationships.parentGroup.value").alias("focal_group_id"),
    ).where(F.col("company_key").isNotNull())
    best = keyed.groupBy("company_key").agg(
        F.min_by(F.struct("focal_company_id", "focal_group_id"), F.col("focal_company_id")).alias("c")
    )
    return best.select("company_key", "c.focal_company_id", "c.focal_group_id")


def counterpart_keys(resolved_cps: DataFrame) -> DataFrame:
    """Counterparties as counterparts: their group when resolved, else themselves."""
    return resolved_cps.select(
        F.col("cp_id").alias("_cp"),
        F.coalesce(F.col("group_id"), F.col("cp_id")).alias("counterpart_id"),
        F.col("group_id").isNotNull().alias("counterpart_is_group"),
    )


def resolve_transactions(priced_txns: DataFrame, companies: DataFrame, resolved_cps: DataFrame) -> DataFrame:
    """Priced transactions with focal group, focal company and counterpart, plus an unresolved reason.

    ``resolve_reason`` is company_unknown (checked first; a null company key counts as
    unknown), counterparty_unknown, or null when both resolve. Left joins, so every
    priced transaction stays exactly once: companies are unique on their integer key and
    counterparties on cp_id.
    """
    comp = company_keys(companies)
    cps = counterpart_keys(resolved_cps)
    j = priced_txns.join(comp, priced_txns["dc_id"] == comp["company_key"], "left").join(
        cps, F.col("counterparty_id") == F.col("_cp"), "left"
    )
    reason = F.when(F.col("company_key").isNull(), F.lit(COMPANY_UNKNOWN)).when(
        F.col("_cp").isNull(), F.lit(COUNTERPARTY_UNKNOWN)
    )
    return j.withColumn("resolve_reason", reason).drop("company_key", "_cp")


def fee_totals(priced_fees: DataFrame) -> DataFrame:
    """Priced fees summed per (txn_type, link_id) before any join (map-side partial aggregation)."""
    return priced_fees.groupBy("txn_type", "link_id").agg(
        F.count(F.lit(1)).alias("fee_count"), F.sum("gbp_amount").alias("fee_gbp")
    )


def fee_attach(resolved_txns: DataFrame, priced_fees: DataFrame) -> DataFrame:
    """Per resolved transaction: how many priced fees belong to it and their GBP total (0 if none).

    A fee belongs to the transaction whose id equals its link_id and whose sheet matches
    its fee_type. Columns: txn_type, transaction_id, fee_count, fee_gbp.
    """
    tot = fee_totals(priced_fees)
    keys = resolved_txns.select("txn_type", F.col("fact_id").alias("transaction_id"))
    j = keys.join(
        tot,
        (keys["txn_type"] == tot["txn_type"]) & (keys["transaction_id"] == tot["link_id"]),
        "left",
    )
    return j.select(
        keys["txn_type"],
        "transaction_id",
        F.coalesce(F.col("fee_count"), F.lit(0)).cast("bigint").alias("fee_count"),
        F.coalesce(F.col("fee_gbp"), F.lit(0.0)).alias("fee_gbp"),
    )


def unattached_fees(priced_fees: DataFrame, resolved_txns: DataFrame) -> DataFrame:
    """Priced fees that belong to no resolved transaction (wrong type, unknown link, or a
    transaction that was quarantined)."""
    keys = resolved_txns.select(F.col("txn_type").alias("_tt"), F.col("fact_id").alias("_tid"))
    return priced_fees.join(
        keys, (priced_fees["txn_type"] == keys["_tt"]) & (priced_fees["link_id"] == keys["_tid"]), "left_anti"
    )


def money_flow(resolved_txns: DataFrame, priced_fees: DataFrame) -> DataFrame:
    """Monthly GBP volume, count and fee revenue per focal group, company, counterpart and direction.

    Fees are summed per transaction first, joined on (txn_type, transaction id), then
    everything is aggregated to the flow grain with partial (map-side) aggregation, so
    a company or counterpart holding a large share of the rows is pre-reduced before
    the shuffle. Nothing is netted.
    """
    tot = fee_totals(priced_fees)
    t = resolved_txns.select("txn_type", "fact_id", *FLOW_KEYS, "counterpart_is_group", "gbp_amount")
    j = t.join(tot, (t["txn_type"] == tot["txn_type"]) & (t["fact_id"] == tot["link_id"]), "left")
    agg = j.groupBy(*FLOW_KEYS).agg(
        F.bool_or("counterpart_is_group").alias("counterpart_is_group"),
        F.sum("gbp_amount").alias("gbp_volume"),
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum("fee_gbp"), F.lit(0.0)).alias("gbp_fee_revenue"),
    )
    return agg.select(
        "focal_group_id",
        "focal_company_id",
        "counterpart_id",
        "counterpart_is_group",
        "direction",
        "month",
        "gbp_volume",
        "txn_count",
        "gbp_fee_revenue",
        flow_source().alias("source"),
    )


def flow_source():
    """Provenance of a flow row: its sheet, both exports, fees if any revenue, counterparty if standalone."""
    sheet = F.when(F.col("direction") == "inflow", F.lit(SRC_OF_DIRECTION["inflow"])).when(
        F.col("direction") == "outflow", F.lit(SRC_OF_DIRECTION["outflow"])
    )
    return sorted_set(
        sheet,
        F.lit(SRC_COMPANIES),
        F.lit(SRC_GROUPS),
        F.when(F.col("gbp_fee_revenue") > 0, F.lit(SRC_FEES)),
        F.when(~F.col("counterpart_is_group"), F.lit(SRC_COUNTERPARTY)),
    )


def provenance_tags(entities: DataFrame, flows: DataFrame) -> DataFrame:
    """Sources behind each entity row and each money-flow row."""
    e = entities.select(
        F.lit("entity").alias("row_kind"),
        F.concat_ws(":", "entity_kind", "entity_id").alias("row_id"),
        F.array_sort(F.array_distinct("source")).alias("source"),
    )
    f = flows.select(
        F.lit("flow").alias("row_kind"),
        F.concat_ws(
            "|",
            F.coalesce("focal_group_id", F.lit("")),
            F.coalesce("focal_company_id", F.lit("")),
            F.coalesce("counterpart_id", F.lit("")),
            "direction",
            F.date_format("month", "yyyy-MM-dd"),
        ).alias("row_id"),
        F.array_sort(F.array_distinct("source")).alias("source"),
    )
    return e.unionByName(f)


def fee_month_shift(resolved_txns: DataFrame, priced_fees: DataFrame) -> DataFrame:
    """Attached priced fees by the month they report in (their transaction's) and their own month.

    Columns: txn_month, fee_month (UTC month of the fee's own instant), fees, fee_gbp. Rows off
    the diagonal are fees that move to another month in the money-flow fact.
    """
    keys = resolved_txns.select(F.col("txn_type").alias("_tt"), F.col("fact_id").alias("_tid"),
                                F.col("month").alias("txn_month"))
    attached = priced_fees.join(keys, (F.col("txn_type") == F.col("_tt")) & (F.col("link_id") == F.col("_tid")))
    own_day = F.date_from_unix_date(F.floor(F.col("instant_ms") / F.lit(86_400_000)).cast("int"))
    return attached.groupBy("txn_month", F.trunc(own_day, "month").alias("fee_month")).agg(
        F.count(F.lit(1)).alias("fees"), F.sum("gbp_amount").alias("fee_gbp"))
