"""Text labels for star views: money amounts, arrow labels and node tooltips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.columns import col_or_name

TOOLTIP_COMPANIES = 5


def pounds(amount: Column | str) -> Column:
    """'£' and whole pounds with comma thousands separators, rounded half to even."""
    return F.concat(F.lit("£"), F.format_number(col_or_name(amount), 0))


def edge_label(volume: Column | str, count: Column | str, fee: Column | str) -> Column:
    """'£V · C txns · £F fee'."""
    return F.concat(
        pounds(volume), F.lit(" · "), col_or_name(count).cast("string"), F.lit(" txns · "), pounds(fee), F.lit(" fee")
    )


def edge_labels(kept: DataFrame) -> DataFrame:
    """One label per kept arrow: item_kind 'edge', item_id source|target|direction|counterpart."""
    return kept.select(
        "focal_group_id",
        F.lit("edge").alias("item_kind"),
        F.concat_ws("|", "source_node_id", "target_node_id", "direction", "counterpart_id").alias("item_id"),
        edge_label("gbp_volume", "txn_count", "gbp_fee_revenue").alias("text"),
    )


def node_labels(star_nodes: DataFrame, summary: DataFrame) -> DataFrame:
    """One tooltip per star node, lines joined by newlines.

    Focal group: name, inflow/outflow over the kept arrows, the company drill count
    and the first five companies (then '+R more'). Counterpart: name and kind,
    inflow/outflow, count and fee over its kept arrows.
    """
    j = star_nodes.join(
        summary.select("focal_group_id", "node_id", "inflow_gbp", "outflow_gbp", "txn_count", "gbp_fee_revenue"),
        ["focal_group_id", "node_id"],
        "left",
    )
    name = F.coalesce(F.col("name"), F.col("node_id"))
    flow_line = F.concat(F.lit("Inflow "), pounds("inflow_gbp"), F.lit(" · Outflow "), pounds("outflow_gbp"))
    k = F.coalesce(F.size("companies"), F.lit(0))
    company_lines = F.transform(
        F.slice(F.coalesce(F.col("companies"), F.array()), 1, TOOLTIP_COMPANIES),
        lambda c: F.concat(
            F.lit("• "),
            F.coalesce(c["focal_company_name"], c["focal_company_id"]),
            F.lit(": "),
            pounds(c["gbp_volume"]),
            F.lit(" ("),
            c["txn_count"].cast("string"),
            F.lit(" txns)"),
        ),
    )
    focal_lines = F.concat(
        F.array(
            F.concat(name, F.lit(" — focal group")),
            flow_line,
            F.concat(
                F.lit("Drill level — "),
                k.cast("string"),
                F.when(k == 1, F.lit(" direct company transacted:")).otherwise(F.lit(" direct companies transacted:")),
            ),
        ),
        company_lines,
        F.when(k > TOOLTIP_COMPANIES, F.array(F.concat(F.lit("• +"), (k - TOOLTIP_COMPANIES).cast("string"),
                                                       F.lit(" more")))).otherwise(F.array().cast("array<string>")),
    )
    kind_line = F.when(
        F.col("node_kind") == "group", F.concat(name, F.lit(" — group counterpart"))
    ).otherwise(F.concat(name, F.lit(" — standalone counterpart (leaf — no sub-entities)")))
    counterpart_lines = F.array(
        kind_line,
        flow_line,
        F.concat(F.col("txn_count").cast("string"), F.lit(" txns · "), pounds("gbp_fee_revenue"), F.lit(" fee")),
    )
    text = F.array_join(F.when(F.col("is_focal"), focal_lines).otherwise(counterpart_lines), "\n")
    return j.select("focal_group_id", F.lit("node").alias("item_kind"), F.col("node_id").alias("item_id"),
                    text.alias("text"))
