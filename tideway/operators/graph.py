"""The published network: endpoints, nodes and directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.columns import fail_when

EDGE_COLUMNS = [
    "source_node_id",
    "target_node_id",
    "direction",
    "focal_group_id",
    "focal_company_id",
    "focal_company_name",
    "counterpart_id",
    "counterpart_is_group",
    "month",
    "year",
    "gbp_volume",
    "txn_count",
    "gbp_fee_revenue",
    "source",
]

NODE_COLUMNS = ["node_id", "name", "node_kind", "node_shape", "is_standalone", "group_id", "source"]


def edge_endpoints(flows: DataFrame) -> DataFrame:
    """Distinct node ids at either end of a flow (a null focal group gives one null row)."""
    return flows.select(F.explode(F.array("focal_group_id", "counterpart_id")).alias("node_id")).distinct()


def node_candidates(entities: DataFrame) -> DataFrame:
    """Entities that can be drawn: those with a node shape (groups and standalone counterparties)."""
    return entities.where(F.col("node_shape").isNotNull()).select(
        F.col("entity_id").alias("node_id"),
        "name",
        F.col("entity_kind").alias("node_kind"),
        "node_shape",
        "is_standalone",
        "group_id",
        "source",
    )


def graph_nodes(entities: DataFrame, flows: DataFrame, strict: bool = True) -> DataFrame:
    """Nodes that take part in some flow.

    In strict mode the job fails unless every endpoint matches exactly one node (a
    group id that names no group, a company without parent group, or a circle and a
    diamond sharing an id all fail).
    """
    cands = node_candidates(entities)
    ends = edge_endpoints(flows)
    if strict:
        per_end = ends.join(cands.select(F.col("node_id").alias("_n")), F.col("node_id").eqNullSafe(F.col("_n")), "left")
        per_end = per_end.groupBy("node_id").agg(F.count("_n").alias("_matches"))
        ends = fail_when(
            per_end,
            F.col("_matches") != 1,
            F.concat(
                F.lit("edge endpoint matches "),
                F.col("_matches").cast("string"),
                F.lit(" nodes: "),
                F.coalesce(F.col("node_id"), F.lit("null")),
            ),
        ).select("node_id")
    return cands.join(ends, "node_id", "left_semi").select(*NODE_COLUMNS)


def graph_edges(flows: DataFrame, companies: DataFrame, strict: bool = True) -> DataFrame:
    """Every flow as a directed edge: inflow runs counterpart → focal group, outflow the reverse.

    Adds year and the focal company's legal name (left join on dcId, unique). In strict
    mode an edge whose company has no name fails the job.
    """
    names = companies.select(F.col("dcId").alias("_dc"), F.col("registration.legalName").alias("focal_company_name"))
    j = flows.join(names, flows["focal_company_id"] == names["_dc"], "left")
    inflow = F.col("direction") == "inflow"
    edges = j.select(
        F.when(inflow, F.col("counterpart_id")).otherwise(F.col("focal_group_id")).alias("source_node_id"),
        F.when(inflow, F.col("focal_group_id")).otherwise(F.col("counterpart_id")).alias("target_node_id"),
        "direction",
        "focal_group_id",
        "focal_company_id",
        "focal_company_name",
        "counterpart_id",
        "counterpart_is_group",
        "month",
        F.year("month").alias("year"),
        "gbp_volume",
        "txn_count",
        "gbp_fee_revenue",
        "source",
    )
    if strict:
        edges = fail_when(
            edges,
            F.col("focal_company_name").isNull(),
            F.concat(F.lit("focal company has no name: "), F.coalesce(F.col("focal_company_id"), F.lit("null"))),
        )
    return edges


def group_to_group(edges: DataFrame) -> DataFrame:
    """Edges whose counterpart is a corporate group, self-loops included."""
    return edges.where(F.col("counterpart_is_group"))
