"""Views over the published edges: period slices, star views and drills.

All views work for every focal group at once (one plan partitioned by focal
group), rather than looping over groups on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.columns import zero_if_null
from tideway.operators.quality import CheckFailed, drill_reconciliation

MEASURES = ["gbp_volume", "txn_count", "gbp_fee_revenue"]
STAR_KEYS = ["focal_group_id", "source_node_id", "target_node_id", "direction", "counterpart_id"]
DEFAULT_TOP_N = 12


def normalise_month(month) -> dt.date:
    """A month given as a date (any day), 'YYYY-MM' or 'YYYY-MM-DD', as its first day."""
    if isinstance(month, dt.datetime):
        return month.date().replace(day=1)
    if isinstance(month, dt.date):
        return month.replace(day=1)
    text = str(month).strip()
    parts = text.split("-")
    if len(parts) == 2:
        return dt.date(int(parts[0]), int(parts[1]), 1)
    if len(parts) == 3:
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2])).replace(day=1)
    raise ValueError(f"not a month: {month!r}")


def period_filter(month=None, year: int | None = None) -> Column:
    """Predicate on edges for one month, one year, or (neither given) every month."""
    if month is not None and year is not None:
        raise ValueError("give a month or a year, not both")
    if month is not None:
        return F.col("month") == F.lit(normalise_month(month))
    if year is not None:
        return F.col("year") == F.lit(int(year))
    return F.lit(True)


def sliced(edges: DataFrame, month=None, year: int | None = None) -> DataFrame:
    return edges.where(period_filter(month, year))


def period_slice(edges: DataFrame, focal_group_id: str, month=None, year: int | None = None) -> DataFrame:
    """One focal group's edges in a month, a year or all periods."""
    return sliced(edges, month, year).where(F.col("focal_group_id") == F.lit(focal_group_id))


def _sums() -> list[Column]:
    return [F.sum("gbp_volume").alias("gbp_volume"), F.sum("txn_count").alias("txn_count"),
            F.sum("gbp_fee_revenue").alias("gbp_fee_revenue")]


def star_edges(edges: DataFrame) -> DataFrame:
    """Edges rolled up over company and month: one arrow per focal group, endpoints, direction, counterpart."""
    return edges.groupBy(*STAR_KEYS).agg(F.bool_or("counterpart_is_group").alias("counterpart_is_group"), *_sums())


def top_counterparts(stars: DataFrame, n: int | None = DEFAULT_TOP_N) -> DataFrame:
    """Per focal group, all arrows of its N counterparts with most inflow + outflow volume.

    Counterparts are ranked by total volume descending, then id ascending; ``n=None``
    keeps all. The ranking filter runs as a per-group top-N (partial limits before the
    shuffle), so a focal group with very many counterparts does not move them all.
    """
    totals = stars.groupBy("focal_group_id", "counterpart_id").agg(F.sum("gbp_volume").alias("_total"))
    ranked = totals.withColumn(
        "cp_rank",
        F.row_number().over(
            Window.partitionBy("focal_group_id").orderBy(F.col("_total").desc(), F.col("counterpart_id").asc())
        ),
    )
    if n is not None:
        ranked = ranked.where(F.col("cp_rank") <= n)
    kept = stars.join(ranked.select("focal_group_id", "counterpart_id", "cp_rank"), ["focal_group_id", "counterpart_id"])
    return kept.select(*STAR_KEYS[:4], "counterpart_id", "counterpart_is_group", *MEASURES, F.col("cp_rank").cast("int"))


def company_breakdown(edges: DataFrame) -> DataFrame:
    """Each focal group's measures per transacting company (keyed by id: names repeat)."""
    return edges.groupBy("focal_group_id", "focal_company_id").agg(
        F.max("focal_company_name").alias("focal_company_name"), *_sums()
    )


def company_list(breakdown: DataFrame) -> DataFrame:
    """Per focal group, its companies ordered by volume descending then id ascending."""
    entry = F.struct(
        (-F.col("gbp_volume")).alias("_k1"),
        F.col("focal_company_id").alias("_k2"),
        F.col("focal_company_name").alias("_n"),
        F.col("gbp_volume").alias("_v"),
        F.col("txn_count").alias("_c"),
    )
    lists = breakdown.groupBy("focal_group_id").agg(F.sort_array(F.collect_list(entry)).alias("_l"))
    return lists.select(
        "focal_group_id",
        F.transform(
            "_l",
            lambda e: F.struct(
                e["_k2"].alias("focal_company_id"),
                e["_n"].alias("focal_company_name"),
                e["_v"].alias("gbp_volume"),
                e["_c"].alias("txn_count"),
            ),
        ).alias("companies"),
    )


def star_nodes(kept: DataFrame, nodes: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Nodes of each focal group's capped star: the group itself and every kept arrow's endpoints."""
    ends = kept.select("focal_group_id", F.explode(F.array("source_node_id", "target_node_id")).alias("node_id"))
    focal = kept.select("focal_group_id", F.col("focal_group_id").alias("node_id"))
    members = ends.unionByName(focal).distinct()
    attrs = nodes.select("node_id", "name", "node_kind", "node_shape", "is_standalone")
    j = members.join(attrs, "node_id", "left").join(company_list(breakdown), "focal_group_id", "left")
    is_focal = F.col("node_id").eqNullSafe(F.col("focal_group_id"))
    return j.select(
        "focal_group_id",
        "node_id",
        "name",
        "node_kind",
        "node_shape",
        "is_standalone",
        is_focal.alias("is_focal"),
        F.when(is_focal, F.col("companies")).alias("companies"),
    )


def node_flow_summary(kept: DataFrame, star_node_rows: DataFrame) -> DataFrame:
    """Inflow, outflow, count and fee per node of each capped star (0 where a side is missing)."""
    def sides(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum(F.when(F.col("direction") == "inflow", F.col("gbp_volume"))).alias("inflow_gbp"),
            F.sum(F.when(F.col("direction") == "outflow", F.col("gbp_volume"))).alias("outflow_gbp"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("gbp_fee_revenue").alias("gbp_fee_revenue"),
        )

    per_group = sides(kept, ["focal_group_id"])
    per_cp = sides(kept, ["focal_group_id", "counterpart_id"]).withColumnRenamed("counterpart_id", "node_id")
    n = star_node_rows.select("focal_group_id", "node_id", "is_focal")
    focal = n.where("is_focal").join(per_group, "focal_group_id", "left")
    other = n.where(~F.col("is_focal")).join(per_cp, ["focal_group_id", "node_id"], "left")
    both = focal.unionByName(other)
    return both.select(
        "focal_group_id",
        "node_id",
        "is_focal",
        zero_if_null("inflow_gbp", 0.0).alias("inflow_gbp"),
        zero_if_null("outflow_gbp", 0.0).alias("outflow_gbp"),
        zero_if_null("txn_count", 0).cast("bigint").alias("txn_count"),
        zero_if_null("gbp_fee_revenue", 0.0).alias("gbp_fee_revenue"),
    )


def ranked_counterparts(edges: DataFrame, nodes: DataFrame, limit: int = 10) -> DataFrame:
    """Largest counterparts by (name, shape, direction) over the given edges, rank 1 = largest."""
    named = edges.join(
        nodes.select(F.col("node_id").alias("counterpart_id"), F.col("name").alias("counterpart_name"), "node_shape"),
        "counterpart_id",
    )
    agg = named.groupBy("counterpart_name", "node_shape", "direction").agg(
        F.sum("gbp_volume").alias("gbp_volume"), F.sum("txn_count").alias("txn_count")
    )
    order = [F.col("gbp_volume").desc(), F.col("counterpart_name").asc(), F.col("node_shape").asc(),
             F.col("direction").asc()]
    top = agg.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "counterpart_name",
        "node_shape",
        "direction",
        "gbp_volume",
        "txn_count",
    )


def monthly_series(edges: DataFrame) -> DataFrame:
    """Monthly volume and count for every focal group and every focal company."""
    g = edges.groupBy(F.col("focal_group_id").alias("entity_id"), "month").agg(
        F.sum("gbp_volume").alias("gbp_volume"), F.sum("txn_count").alias("txn_count")
    )
    c = edges.groupBy(F.col("focal_company_id").alias("entity_id"), "month").agg(
        F.sum("gbp_volume").alias("gbp_volume"), F.sum("txn_count").alias("txn_count")
    )
    return g.select(F.lit("group").alias("level"), "*").unionByName(c.select(F.lit("company").alias("level"), "*"))


def period_rollup(edges: DataFrame) -> DataFrame:
    """Per focal group, counterpart and direction: sums by month, by year and over all periods."""
    keys = ["focal_group_id", "counterpart_id", "direction"]
    sets = [keys + ["year", "month"], keys + ["year"], keys]
    return edges.groupingSets(sets, *keys, "year", "month").agg(*_sums()).select(
        *keys, F.col("year").cast("int").alias("year"), "month", *MEASURES
    )


def company_counterpart_matrix(edges: DataFrame) -> DataFrame:
    """Measures per transacting company, counterpart id and direction (names may repeat)."""
    return edges.groupBy("focal_company_id", "counterpart_id", "direction").agg(
        F.max("focal_company_name").alias("focal_company_name"), *_sums()
    ).select("focal_company_id", "focal_company_name", "counterpart_id", "direction", *MEASURES)


def drill_by_month(group_edges: DataFrame) -> DataFrame:
    """One group's measures per company and month, with each company's volume rank in the group."""
    per_month = group_edges.groupBy("focal_company_id", "month").agg(
        F.max("focal_company_name").alias("focal_company_name"),
        F.sum("gbp_volume").alias("gbp_volume"),
        F.sum("txn_count").alias("txn_count"),
    )
    totals = group_edges.groupBy("focal_company_id").agg(F.sum("gbp_volume").alias("_total"))
    ranks = totals.select(
        "focal_company_id",
        F.row_number()
        .over(Window.orderBy(F.col("_total").desc(), F.col("focal_company_id").asc()))
        .cast("int")
        .alias("company_rank"),
    )
    return per_month.join(ranks, "focal_company_id").select(
        "focal_company_id", "focal_company_name", "month", "gbp_volume", "txn_count", "company_rank"
    )


def checked_drill(edges: DataFrame, focal_group_id: str | None) -> DataFrame:
    """``drill_by_month`` of one group; fails if its companies do not add up to it, or belong to others too.

    ``edges`` holds those of all groups, or a shared company could not be seen.
    """
    own = F.col("focal_group_id").eqNullSafe(F.lit(focal_group_id))
    bad = drill_reconciliation(edges).where(own & ~F.col("ok")).first()
    if bad:
        raise CheckFailed(f"the drill does not reconcile: {bad.asDict()}")
    return drill_by_month(edges.where(own))


def intergroup_books(edges: DataFrame) -> DataFrame:
    """What the paying and the receiving group each booked for money between them, month by month.

    ``edges`` are those between groups. An outflow is the payer's entry, an inflow the receiver's.
    """
    paid, booked = F.col("direction") == "outflow", {"volume": "gbp_volume", "count": "txn_count"}
    sides = {"payer": paid, "receiver": ~paid}
    sums = [F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0)).alias(f"{who}_{what}") for who, side in sides.items() for what, column in booked.items()]
    return edges.groupBy(F.col("source_node_id").alias("payer_group_id"), F.col("target_node_id").alias("receiver_group_id"), "month").agg(
        *sums).withColumn("difference", F.col("payer_volume") - F.col("receiver_volume"))


def relationship_changes(flows: DataFrame) -> DataFrame:
    """Which counterparts of a group are new, kept, lost or back in each calendar month.

    A relationship has a row for every month in which it is active, and for the month after its last
    active one unless the flows end before.
    """
    keys = ["focal_group_id", "counterpart_id"]
    active = flows.groupBy(*keys, "month").agg(F.sum("gbp_volume").alias("gbp_volume"))
    order = Window.partitionBy(*keys).orderBy("month")
    before, after = F.lag("month").over(order), F.lead("month").over(order)
    follows = before == F.add_months("month", -1)
    change = F.when(F.isnull(before), F.lit("new")).when(follows, F.lit("kept")).otherwise(F.lit("returned"))
    volume = F.col("gbp_volume")
    seen = active.select(*keys, "month", change.alias("change"), volume, F.when(follows, F.lag("gbp_volume").over(order)).otherwise(F.lit(0.0)).alias("previous_volume"),
                         (F.isnull(after) | (after > F.add_months("month", 1))).alias("stops"))
    last = flows.agg(F.max("month")).first()[0]
    lost = seen.where(F.col("stops") & (F.col("month") < F.lit(last))).select(
        *keys, F.add_months("month", 1).alias("month"), F.lit("lost").alias("change"), F.lit(0.0).alias("gbp_volume"), volume.alias("previous_volume"))
    return seen.drop("stops").unionByName(lost)
