"""Named warehouse queries: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the raw input tables. Every query builds its plan
from the inputs through the stages of ``Build`` and leaves execution to Spark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.functions.columns import fail_when

from tideway.functions import labels as lbl
from tideway.operators import entities as ent
from tideway.operators import flows as flw
from tideway.operators import graph as grf
from tideway.operators import quality as qa
from tideway.operators import views as vw
from tideway.operators.facts import stacked_transactions
from tideway.operators.pricing import AMOUNT_MISSING, FEE_UNATTACHED, FX_REASONS
from tideway.plans import warehouse as wh
from tideway.plans.build import Build
from tideway.session import new_run_dir
from tideway.sources.stored import Store

DEFAULT_SLICE_MONTH = "2025-10"
_DEFAULT = object()


# Stages written once and read back by queries that use them in several branches.
NETWORK = ("edges",)
CHECKS = ("reasoned", "money_flow")


def _b(spark: SparkSession, root: str, materialize: tuple[str, ...] = ()) -> Build:
    return Build(spark, root, materialize=materialize)


def _written(spark: SparkSession, job: str, partition_by: tuple[str, ...] = (), **tables: DataFrame) -> Store:
    """The tables of one job, written to a fresh folder under the shared one and published together."""
    store = Store(spark, new_run_dir(spark, job))
    for name, rows in tables.items():
        store.write(name, rows, partition_by)
    store.publish()
    return store


def _scalar(df: DataFrame, column: str):
    """One value of a one-row result (a chosen group or company id)."""
    row = df.select(column).first()
    return None if row is None else row[0]


# -- facts and pricing -------------------------------------------------------------------
def directed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Both sheets as one replay-free set of transactions with stream, direction and month."""
    t = _b(spark, root).transactions
    return t.select("txn_type", "direction", "transaction_id", "dc_id", "counterparty_id", "tx_date", "tx_time",
                    "tx_currency", "tx_value_ccy", "month")


def settlement_instant(spark: SparkSession, root: str) -> DataFrame:
    """Settlement instant in UTC epoch milliseconds for every transaction and fee."""
    return _b(spark, root).facts.select("stream", "fact_id", "instant_ms")


def rate_series_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every positional rate tuple decoded by its own feed's field order."""
    return _b(spark, root).rate_points


def rate_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per rate interval with UTC timestamps."""
    return _b(spark, root).rate_dimension


def fx_asof_match(spark: SparkSession, root: str) -> DataFrame:
    """Each non-GBP fact with an instant, matched to the one rate point governing it (or nulls)."""
    b = _b(spark, root)
    m = b.matched.where(F.col("currency").isNotNull() & (F.col("currency") != "GBP") & F.col("instant_ms").isNotNull())
    return m.select("stream", "fact_id", "currency", "instant_ms", F.col("match_rate_id").alias("rate_id"),
                    F.col("match_from_ms").alias("valid_from_ms"), F.col("match_till_ms").alias("valid_till_ms"),
                    F.col("match_rate").alias("rate"))


def fx_reason(spark: SparkSession, root: str) -> DataFrame:
    """Every fact with a GBP rate or exactly one FX reason."""
    return _b(spark, root).reasoned.select("stream", "fact_id", "currency", "instant_ms", "fx_rate_id", "fx_rate",
                                           "fx_quarantine_reason")


def gbp_convert(spark: SparkSession, root: str) -> DataFrame:
    """Priced facts with gbp_amount = amount × rate, unrounded; written with one partition per stream."""
    priced = _b(spark, root).priced.select("stream", "fact_id", "txn_type", "link_id", "currency", "amount",
                                           "instant_ms", "month", "fx_rate_id", "fx_rate", "gbp_amount")
    return _written(spark, "priced", ("stream",), priced=priced).table("priced")


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Facts that cannot be priced, with one reason each; written with one partition per stream."""
    held = _b(spark, root).quarantined.select("stream", "fact_id", "txn_type", "link_id", "currency", "amount",
                                              "instant_ms", "quarantine_reason")
    return _written(spark, "quarantine", ("stream",), quarantine=held).table("quarantine")


def fact_rate_attach(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction joined to its one FX match row; a lost or repeated transaction fails the job."""
    b = _b(spark, root)
    t = b.transactions
    r = b.reasoned.where(F.col("stream") != "fee").select(
        F.col("stream").alias("_s"), F.col("fact_id").alias("_id"), "fx_rate_id", "fx_rate", "fx_quarantine_reason",
        F.lit(1).alias("_hit"))
    j = t.join(r, (t["stream"] == r["_s"]) & (t["transaction_id"] == r["_id"]), "left")
    j = j.withColumn("_n", F.count("_hit").over(Window.partitionBy("stream", "transaction_id")))
    j = fail_when(j, F.col("_n") != 1, F.concat(F.lit("transaction without exactly one match row: "),
                                                F.col("transaction_id")))
    return j.select("txn_type", "transaction_id", "dc_id", "counterparty_id", "tx_currency", "tx_value_ccy", "month",
                    "fx_rate_id", "fx_rate", "fx_quarantine_reason")


def unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business keys on more than one raw row of a stream."""
    i = _b(spark, root).inputs
    return qa.unique_keys(i.deposits, i.withdrawals, i.fees)


# -- entities and flows ------------------------------------------------------------------
def counterparty_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Each counterparty's group: its own, its company's parent, or none (standalone)."""
    return _b(spark, root).counterparties.select("cp_id", "cp_name", "group_id", "is_standalone", "node_shape")


def entity_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Groups, companies and counterparties in one dimension with shape and provenance."""
    b = _b(spark, root)
    i = b.inputs
    return ent.checked_entity_dimension(b.entities, i.corporate_groups, i.companies, i.counterparties)


def transaction_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Priced transactions with focal group, focal company and counterpart.

    Those that lack one go to a quarantine table with the reason.
    """
    b = _b(spark, root, ("resolution",))
    _written(spark, "unresolved", quarantine=b.unresolved.withColumnRenamed("resolve_reason", "quarantine_reason"))
    return b.resolved.select(
        "txn_type", F.col("fact_id").alias("transaction_id"), "direction", "month", "gbp_amount", "focal_group_id",
        "focal_company_id", "counterpart_id", "counterpart_is_group")


def fee_attach(spark: SparkSession, root: str) -> DataFrame:
    """Per resolved transaction: its priced fees' count and GBP total; fees without one go to a quarantine table."""
    b = _b(spark, root, ("reasoned", "resolution"))
    _written(spark, "unattached", quarantine=b.unattached_fees.withColumn("quarantine_reason", F.lit(FEE_UNATTACHED)))
    return b.fee_attach


def money_flow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly GBP volume, count and fee revenue per focal group, company, counterpart and direction.

    Written by month; fails unless counts and sums agree with the facts behind them.
    """
    b = _b(spark, root, ("reasoned", "resolution"))
    flows = _written(spark, "money-flow", ("month",), money_flow=b.money_flow).table("money_flow")
    totals = flows.agg(F.sum("txn_count"), qa.money("gbp_volume"), qa.money("gbp_fee_revenue")).first()
    facts = (*b.resolved.agg(F.count(F.lit(1)), qa.money("gbp_amount")).first(), *b.fee_attach.agg(qa.money("fee_gbp")).first())
    if any(abs((a or 0) - (b or 0)) > qa.RECONCILE_TOLERANCE for a, b in zip(totals, facts)):
        raise qa.CheckFailed(f"the money flow holds {tuple(totals)}, its facts {facts} (count, volume, fees)")
    return flows


def provenance_tags(spark: SparkSession, root: str) -> DataFrame:
    """Sources behind every entity row and every money-flow row."""
    b = _b(spark, root)
    return flw.provenance_tags(b.entities, b.money_flow)


def fact_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction and fee: kept or held back, why, at which rate, and where it counts."""
    return _b(spark, root, ("reasoned", "resolution")).ledger


# -- graph -------------------------------------------------------------------------------
def edge_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return _b(spark, root).endpoints


def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The groups and standalone counterparties that take part in some flow, written as a table."""
    return _written(spark, "nodes", node=_b(spark, root).nodes).table("node")


def graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every flow as a directed edge, written by month."""
    return _written(spark, "edges", ("month",), edge=_b(spark, root).edges).table("edge")


def group_to_group(spark: SparkSession, root: str) -> DataFrame:
    e = grf.group_to_group(_b(spark, root).edges)
    return e.select("source_node_id", "target_node_id", "direction", "focal_group_id", "focal_company_id",
                    "counterpart_id", "month", "gbp_volume", "txn_count", "gbp_fee_revenue")


def intergroup_books(spark: SparkSession, root: str) -> DataFrame:
    """Payers' and receivers' books for money between groups, month by month."""
    return vw.intergroup_books(grf.group_to_group(_b(spark, root).edges))


def relationship_changes(spark: SparkSession, root: str) -> DataFrame:
    """New, kept, lost and returned counterparts of each group, month by month."""
    return vw.relationship_changes(_b(spark, root, ("money_flow",)).money_flow)


def star_edges(spark: SparkSession, root: str, month=None, year: int | None = None) -> DataFrame:
    return vw.star_edges(vw.sliced(_b(spark, root).edges, month, year))


def top_counterparts(spark: SparkSession, root: str, n: int | None = vw.DEFAULT_TOP_N, month=None,
                     year: int | None = None) -> DataFrame:
    return vw.top_counterparts(vw.star_edges(vw.sliced(_b(spark, root).edges, month, year)), n)


def _star(b: Build, n: int | None = vw.DEFAULT_TOP_N, month=None, year: int | None = None):
    edges = vw.sliced(b.edges, month, year)
    kept = vw.top_counterparts(vw.star_edges(edges), n)
    nodes = vw.star_nodes(kept, b.nodes, vw.company_breakdown(edges))
    return kept, nodes


def star_nodes(spark: SparkSession, root: str) -> DataFrame:
    return _star(_b(spark, root, NETWORK))[1]


def company_breakdown(spark: SparkSession, root: str, month=None, year: int | None = None) -> DataFrame:
    return vw.company_breakdown(vw.sliced(_b(spark, root).edges, month, year))


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return vw.monthly_series(_b(spark, root).edges)


def period_rollup(spark: SparkSession, root: str) -> DataFrame:
    return vw.period_rollup(_b(spark, root).edges)


def node_flow_summary(spark: SparkSession, root: str) -> DataFrame:
    kept, nodes = _star(_b(spark, root, NETWORK))
    return vw.node_flow_summary(kept, nodes)


def graph_labels(spark: SparkSession, root: str) -> DataFrame:
    kept, nodes = _star(_b(spark, root, NETWORK))
    summary = vw.node_flow_summary(kept, nodes)
    return lbl.edge_labels(kept).unionByName(lbl.node_labels(nodes, summary))


def network_census(spark: SparkSession, root: str) -> DataFrame:
    """Entities and nodes by kind and shape; edges, group-to-group edges and focal groups."""
    b = _b(spark, root, NETWORK)
    shape = F.coalesce(F.col("node_shape"), F.lit("none"))
    ents = b.entities.groupBy(F.col("entity_kind").alias("kind"), shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("value")).select(F.lit("entities").alias("measure"), "kind", "shape", "value")
    nodes = b.nodes.groupBy(F.col("node_kind").alias("kind"), shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("value")).select(F.lit("nodes").alias("measure"), "kind", "shape", "value")
    e = b.edges.agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.col("counterpart_is_group")).alias("group_to_group_edges"),
        F.countDistinct("focal_group_id").alias("focal_groups"),
    ).unpivot([], ["edges", "group_to_group_edges", "focal_groups"], "measure", "value").select(
        "measure", F.lit("all").alias("kind"), F.lit("all").alias("shape"), F.col("value").cast("bigint"))
    return ents.unionByName(nodes).unionByName(e)


# -- quality -----------------------------------------------------------------------------
def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids present in both sheets, with raw row counts per sheet."""
    i = _b(spark, root).inputs
    d = i.deposits.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("deposit_rows"))
    w = i.withdrawals.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("withdrawal_rows"))
    return d.join(w, "transaction_id").where(F.col("transaction_id").isNotNull())


def unpriced_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Currencies used by raw fact rows that no feed has a series for, other than GBP."""
    b = _b(spark, root)
    i = b.inputs
    used = i.deposits.select(F.col("tx_currency").alias("currency")).unionByName(
        i.withdrawals.select(F.col("tx_currency").alias("currency"))).unionByName(
        i.fees.select(F.col("fee_currency").alias("currency"))).where(F.col("currency").isNotNull())
    known = i.rate_feeds.select(F.explode("series_keys").alias("currency")).distinct()
    unknown = used.where(F.col("currency") != "GBP").join(known, "currency", "left_anti")
    return unknown.groupBy("currency").agg(F.count(F.lit(1)).alias("fact_rows"))


def schema_contract(spark: SparkSession, root: str) -> DataFrame:
    return qa.schema_contract(spark, _b(spark, root).inputs)


def period_contract(spark: SparkSession, root: str) -> DataFrame:
    i = _b(spark, root).inputs
    return qa.period_contract(i.deposits, i.withdrawals)


def row_conservation(spark: SparkSession, root: str) -> DataFrame:
    return qa.row_conservation(_b(spark, root, CHECKS))


def measure_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return qa.measure_reconciliation(_b(spark, root, CHECKS))


def quarantine_ledger(spark: SparkSession, root: str) -> DataFrame:
    return qa.quarantine_ledger(_b(spark, root, CHECKS))


def graph_integrity(spark: SparkSession, root: str) -> DataFrame:
    b = _b(spark, root, CHECKS)
    return qa.graph_integrity(b.drawn_nodes, b.drawn_edges, b.entities)


def drill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return qa.drill_reconciliation(_b(spark, root, NETWORK).edges)


def rate_lineage_audit(spark: SparkSession, root: str) -> DataFrame:
    b = _b(spark, root)
    return qa.rate_lineage_audit(b.reasoned, b.rate_dimension)


def declared_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.declared_counts(_b(spark, root).inputs)


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    return qa.referential_integrity(_b(spark, root))


# -- profiling ---------------------------------------------------------------------------
def _sheets(b: Build) -> dict[str, DataFrame]:
    i = b.inputs
    return {"deposits": i.deposits, "withdrawals": i.withdrawals, "fees": i.fees, "counterparties": i.counterparties}


# -- dimensions --------------------------------------------------------------------------
def company_flatten(spark: SparkSession, root: str) -> DataFrame:
    return ent.company_flatten(_b(spark, root).inputs.companies)


def group_flatten(spark: SparkSession, root: str) -> DataFrame:
    return ent.group_flatten(_b(spark, root).inputs.corporate_groups)


def attribute_widen(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of companies and groups, one row per value; also written as one wide table for each kind."""
    i = _b(spark, root).inputs
    company, group = ent.attribute_cells(i.companies, "company", "dcId"), ent.attribute_cells(i.corporate_groups, "group", "groupId")
    _written(spark, "attributes", company=ent.widen(ent.company_flatten(i.companies), company, "dc_id"),
             corporate_group=ent.widen(ent.group_flatten(i.corporate_groups), group, "group_id"))
    return company.unionByName(group)


def prc_reasons() -> list[str]:
    return [*FX_REASONS, AMOUNT_MISSING]


# -- warehouse ---------------------------------------------------------------------------
def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole warehouse into a fresh folder under the shared folder; returns the edge table."""
    return wh.build_warehouse(spark, root, new_run_dir(spark, "warehouse"))


def strict_build(spark: SparkSession, root: str) -> DataFrame:
    """Build in strict mode into a fresh folder; returns the priced facts that it rejects."""
    return wh.strict_build(spark, root, new_run_dir(spark, "warehouse"))


def month_partition_land(spark: SparkSession, root: str) -> DataFrame:
    """Land both sheets' raw rows by stream and month of tx_date; returns rows per partition."""
    i = _b(spark, root).inputs
    store = Store(spark, new_run_dir(spark, "landing"))
    rows = wh.land_months(stacked_transactions(i.deposits, i.withdrawals), store, whole=True)
    store.publish()
    return rows


def month_repair(spark: SparkSession, root: str, month: str = "2025-11") -> DataFrame:
    """Build a warehouse, then rebuild one month alone; returns that month's money-flow rows."""
    out = new_run_dir(spark, "warehouse")
    wh.build_warehouse(spark, root, out)
    return wh.repair_month(spark, root, out, month)


def fee_month_shift(spark: SparkSession, root: str) -> DataFrame:
    """Attached fees by reporting month (their transaction's) against their own month."""
    b = _b(spark, root)
    return flw.fee_month_shift(b.resolved, b.priced_fees)
