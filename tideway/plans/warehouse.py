"""Building the warehouse: every layer written as Parquet, checks before anything is published.

Tables of the store under the warehouse folder:

    checks/{schema_contract,period_contract,unique_keys,declared_counts}
    raw/transactions            partitioned by stream, month (rows unchanged)
    live/{transactions,fees,counterparties}
    core/{company,corporate_group,exchange_rate}
    core/fx_reason              partitioned by stream
    shape/{company,corporate_group}   widened attributes
    shape/priced                partitioned by stream (deposit, withdrawal, fee) and month
    shape/resolution            partitioned by month; priced transactions with their place in the network, or why they have none
    shape/quarantine            partitioned by stream and month, one reason per row
    data_mart/{entity,money_flow(month)}
    curated/{node,edge(month)}
    report/{unplaced,stage_report,measure_reconciliation,graph_integrity}

A build writes whole tables and publishes them together once all checks have passed; a build that
fails leaves the last one as it was. A month repair replaces only that month's partitions. Each
written stage is read back for the next, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.columns import fail_when, month_start
from tideway.operators import entities as ent
from tideway.operators import quality as qa
from tideway.operators.facts import stacked_transactions
from tideway.operators.graph import EDGE_COLUMNS
from tideway.operators.pricing import FEE_UNATTACHED
from tideway.operators.quality import CheckFailed
from tideway.plans.build import Build
from tideway.sources.conform import conform, consolidate
from tideway.sources.inputs import Inputs
from tideway.sources.stored import Store

log = logging.getLogger(__name__)

FLOW_COLUMNS = ("focal_group_id", "focal_company_id", "counterpart_id", "counterpart_is_group", "direction", "month",
                "gbp_volume", "txn_count", "gbp_fee_revenue", "source")


class UnplacedFacts(CheckFailed):
    """A strict build found priced facts that no money flow can hold."""


def _require(rows, ok, what: str) -> None:
    bad = [r.asDict() for r in rows if not ok(r)]
    if bad:
        raise CheckFailed(f"{what} failed: {bad[:5]}")


def land_months(stacked: DataFrame, store: Store, months=qa.DEFAULT_PERIOD, whole: bool = False) -> DataFrame:
    """Write raw transaction rows unchanged, partitioned by stream and month of tx_date.

    ``whole`` replaces the table; else only ``months`` are replaced, and those without rows
    become empty. A row without a date or outside the period fails the job. Returns rows per
    (stream, month).
    """
    m = month_start("tx_date")
    bad = F.col("tx_date").isNull() | ~m.isin(list(months))
    rows = fail_when(stacked, bad, F.concat(F.lit("transaction outside the period or without a date: "),
                                            F.coalesce(F.col("transaction_id"), F.lit("null"))))
    landed = rows.drop("txn_type", "direction").withColumn("month", m)
    parts = ("stream", "month")
    back = store.write("raw/transactions", landed, parts) if whole else store.replace("raw/transactions", landed, parts, F.col("month").isin(list(months)))
    return back.groupBy("stream", "month").agg(F.count(F.lit(1)).alias("rows"))


def read_landed(store: Store) -> tuple[DataFrame, DataFrame]:
    """The landed raw partitions as the two sheets (partition columns dropped)."""
    landed = store.table("raw/transactions")
    sheet = lambda stream: landed.where(F.col("stream") == stream).drop("stream", "month")
    return sheet("deposit"), sheet("withdrawal")


def pre_landing_checks(inputs: Inputs, store: Store) -> None:
    """Schema, period, key-uniqueness and declared-count checks, written and enforced."""
    schema = store.write("checks/schema_contract", qa.schema_contract(store.spark, inputs))
    _require(schema.collect(), lambda r: r["ok"], "schema_contract")
    period = store.write("checks/period_contract", qa.period_contract(inputs.deposits, inputs.withdrawals))
    _require(period.collect(), lambda r: r["missing_date"] == 0 and r["out_of_period"] == 0, "period_contract")
    keys = store.write("checks/unique_keys", qa.unique_keys(inputs.deposits, inputs.withdrawals, inputs.fees))
    _require(keys.where("distinct_rows > 1").limit(5).collect(), lambda r: False, "unique_keys")
    store.write("checks/declared_counts", qa.declared_counts(inputs))


QUARANTINE_COLUMNS = ("stream", "fact_id", "txn_type", "link_id", "currency", "amount", "instant_ms", "month",
                      "direction", "dc_id", "counterparty_id")


def unplaced_facts(b: Build) -> DataFrame:
    """Priced facts that no flow can hold: unresolved transactions and unattached fees."""
    return b.unresolved.select(*QUARANTINE_COLUMNS, F.col("resolve_reason").alias("quarantine_reason"), "gbp_amount").unionByName(
        b.unattached_fees.select(*QUARANTINE_COLUMNS, F.lit(FEE_UNATTACHED).alias("quarantine_reason"), "gbp_amount"))


def held_facts(b: Build) -> DataFrame:
    """Every held-back fact with one reason: FX or amount, unresolved, or unattached."""
    return b.quarantined.select(*QUARANTINE_COLUMNS, "quarantine_reason").unionByName(unplaced_facts(b).drop("gbp_amount"))


def build_warehouse(spark: SparkSession, root: str, out: str, strict: bool = False,
                    inputs: Inputs | None = None) -> DataFrame:
    """Build every layer from the inputs under ``root`` into ``out``; returns the published edges.

    ``strict`` fails the build when priced transactions cannot be resolved or priced fees
    cannot be attached (instead of quarantining them). ``inputs`` may replace the stored
    inputs (for example a rate feed as it stood at an earlier time).
    """
    inputs = inputs or Inputs(spark, root)
    store = Store(spark, out)
    pre_landing_checks(inputs, store)

    land_months(stacked_transactions(inputs.deposits, inputs.withdrawals), store, whole=True)
    dep, wd = read_landed(store)
    store.write("live/transactions", consolidate(dep, wd))
    store.write("live/fees", conform(inputs.fees, "fees"))
    store.write("live/counterparties", conform(inputs.counterparties, "counterparties"))

    landed = inputs.with_tables(deposits=dep, withdrawals=wd)
    b = Build(spark, root, strict=strict, inputs=landed, materialize=("rate_successors",))

    companies = store.write("core/company", ent.company_flatten(inputs.companies))
    groups = store.write("core/corporate_group", ent.group_flatten(inputs.corporate_groups))
    store.write("core/exchange_rate", b.rate_dimension)
    b.provide("reasoned", store.write("core/fx_reason", b.reasoned, ("stream",)))

    store.write("shape/company", ent.widen(companies, ent.attribute_cells(inputs.companies, "company", "dcId"), "dc_id"))
    store.write("shape/corporate_group", ent.widen(groups, ent.attribute_cells(inputs.corporate_groups, "group", "groupId"), "group_id"))
    b.provide("priced", store.write("shape/priced", b.priced, ("stream", "month")))
    b.provide("resolution", store.write("shape/resolution", b.resolution, ("month",)))
    unplaced = store.write("report/unplaced", unplaced_facts(b))
    b.provide("unattached_fees", unplaced.where(F.col("stream") == "fee"))
    store.write("shape/quarantine", held_facts(b), ("stream", "month"))

    b.provide("entities", store.write("data_mart/entity", ent.checked_entity_dimension(
        b.entities, inputs.corporate_groups, inputs.companies, inputs.counterparties)))
    flows = store.write("data_mart/money_flow", b.money_flow, ("month",))
    b.provide("money_flow", flows)
    grain = flows.groupBy("focal_group_id", "focal_company_id", "counterpart_id", "direction", "month").count()
    _require(grain.where("count > 1").limit(5).collect(), lambda r: False, "money-flow grain")
    b.provide("nodes", store.write("curated/node", b.drawn_nodes))
    b.provide("edges", store.write("curated/edge", b.drawn_edges, ("month",)))

    report = store.write("report/stage_report", qa.row_conservation(b))
    _require(report.collect(), lambda r: r["conserved"], "row_conservation")
    recon = store.write("report/measure_reconciliation", qa.measure_reconciliation(b)).collect()
    _require(recon, lambda r: r["ok"], "measure_reconciliation")
    integrity = store.write("report/graph_integrity", qa.graph_integrity(b.nodes, b.edges, b.entities))
    _require(integrity.collect(), lambda r: r["violations"] == 0, "graph_integrity")
    if strict and not all(r["strict_ok"] for r in recon):
        store.publish("report/unplaced", "report/measure_reconciliation")
        counts = unplaced.groupBy("quarantine_reason").count().orderBy("quarantine_reason").collect()
        raise UnplacedFacts("the strict build failed on priced facts without a place: " + ", ".join(f"{n} {reason}" for reason, n in counts))

    store.publish()
    return store.table("curated/edge").select(*EDGE_COLUMNS)


def strict_build(spark: SparkSession, root: str, out: str, inputs: Inputs | None = None) -> DataFrame:
    """A build that fails if any priced fact misses the money flow; returns the facts it rejects.

    Whether it fails or not, the rejected facts are listed (stream, fact_id, reason, gbp_amount);
    if it fails, the reasons are logged and the nodes and edges of the last build stay.
    """
    try:
        build_warehouse(spark, root, out, strict=True, inputs=inputs)
    except UnplacedFacts as failure:
        log.error("%s", failure)
    return Store(spark, out).table("report/unplaced").select("stream", "fact_id", F.col("quarantine_reason").alias("reason"), "gbp_amount")


def repair_month(spark: SparkSession, root: str, out: str, month, inputs: Inputs | None = None) -> DataFrame:
    """Rebuild one month (raw partition, priced and quarantined facts, flows, edges) alone.

    Fees count in the month of their transaction, whatever their own date; their prices are
    replaced too. Other months are left as they are; running it twice gives the same tables.
    """
    first = month if isinstance(month, dt.date) else dt.date.fromisoformat(f"{str(month)[:7]}-01")
    inputs, store = inputs or Inputs(spark, root), Store(spark, out)
    in_month = month_start("tx_date") == F.lit(first)
    stacked = stacked_transactions(inputs.deposits.where(in_month), inputs.withdrawals.where(in_month))
    land_months(stacked, store, months=(first,))
    dep, wd = read_landed(store)
    # Only fees of this month's transactions can change it: price just those.
    keys = stacked.select(F.col("txn_type").alias("_tt"), F.col("transaction_id").alias("_tid")).distinct()
    of_month = lambda fees, kind: fees.join(keys, (F.col(kind) == F.col("_tt")) & (F.col("link_id") == F.col("_tid")), "left_semi")
    b = Build(spark, root, inputs=inputs.with_tables(
        deposits=dep.where(in_month), withdrawals=wd.where(in_month), fees=of_month(inputs.fees, "fee_type")),
        materialize=("rate_successors", "reasoned", "resolution"))
    fee, scope = F.col("stream") == "fee", F.col("month") == F.lit(first)
    for name, rows in (("shape/priced", b.priced), ("shape/quarantine", held_facts(b))):
        fees = store.table(name).where(fee)
        others = fees.join(of_month(fees, "txn_type").select("fact_id"), "fact_id", "left_anti")
        store.replace(name, rows.unionByName(others.select(rows.columns)), ("stream", "month"), fee | scope)
    store.replace("shape/resolution", b.resolution, ("month",), scope)
    flows = store.replace("data_mart/money_flow", b.money_flow, ("month",), scope)
    b.provide("money_flow", flows.where(scope))
    store.replace("curated/edge", b.edges, ("month",), scope)
    store.publish()
    return flows.where(scope).select(*FLOW_COLUMNS)


def month_rows(priced: DataFrame, months: list) -> DataFrame:
    """Priced transactions of ``months`` and the priced fees linked to them.

    Fees carry no month of their own, so they are kept by a semi-join on their
    transaction; only those fees enter the recomputation.
    """
    txns = priced.where(F.col("stream").isin("deposit", "withdrawal") & F.col("month").isin(months))
    keys = txns.select(F.col("txn_type").alias("_tt"), F.col("fact_id").alias("_tid"))
    fees = priced.where(F.col("stream") == "fee")
    fees = fees.join(keys, (F.col("txn_type") == F.col("_tt")) & (F.col("link_id") == F.col("_tid")), "left_semi")
    return txns.unionByName(fees)


def refresh_months(root: str, store: Store, months: list, inputs: Inputs | None = None) -> None:
    """Recompute money flow and edges of ``months`` from the store's priced facts; only those partitions change."""
    if not months:
        return
    b = Build(store.spark, root, inputs=inputs)
    b.provide("priced", month_rows(store.table("shape/priced"), months))
    scope = F.col("month").isin(months)
    flows = store.replace("data_mart/money_flow", b.money_flow, ("month",), scope)
    b.provide("money_flow", flows.where(scope))
    store.replace("curated/edge", b.edges, ("month",), scope)
