"""Data-quality checks. Each returns a DataFrame of counts or violations; the build fails on them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.columns import fail_when, month_start
from tideway.operators.facts import TRANSACTION_STREAMS
from tideway.sources.inputs import INPUT_NAMES, Inputs, expected_columns


class CheckFailed(RuntimeError):
    """A data-quality check did not pass; nothing is published."""


RECONCILE_TOLERANCE = 1e-3
DRILL_TOLERANCE = 0.01
DEFAULT_PERIOD = tuple(dt.date(2025, m, 1) for m in range(7, 13))

# Envelope paths that must exist inside rate_feeds.meta.
RATE_FEED_ENVELOPE = ("base", "coverage", "tuple.fieldOrder")


def _has_path(struct_type, path: str) -> bool:
    node = struct_type
    for part in path.split("."):
        names = getattr(node, "names", None)
        if not names or part not in names:
            return False
        node = node[part].dataType
    return True


def schema_contract(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Per input: expected columns missing and unexpected ones present; plus the two sheets compared."""
    rows = []
    actual = {}
    for name in INPUT_NAMES:
        schema = inputs.raw(name).schema
        actual[name] = schema.names
        expected = expected_columns(name)
        missing = set(expected) - set(schema.names)
        if name == "rate_feeds" and "meta" in schema.names:
            missing |= {f"meta.{p}" for p in RATE_FEED_ENVELOPE if not _has_path(schema["meta"].dataType, p)}
        missing = sorted(missing)
        extra = sorted(set(schema.names) - set(expected))
        rows.append((name, missing, extra, not missing, None))
    dep, wd = actual["deposits"], actual["withdrawals"]
    rows.append(
        (
            "deposits~withdrawals",
            sorted(set(dep) - set(wd)),
            sorted(set(wd) - set(dep)),
            set(dep) == set(wd),
            dep == wd,
        )
    )
    schema = "table_name string, missing array<string>, extra array<string>, ok boolean, same_order boolean"
    return spark.createDataFrame(rows, schema)


def period_contract(deposits: DataFrame, withdrawals: DataFrame, months=DEFAULT_PERIOD) -> DataFrame:
    """Per transaction sheet: raw rows, rows without a date, rows outside the period."""
    parts = []
    for (stream, _, _, _, _), sheet in zip(TRANSACTION_STREAMS, (deposits, withdrawals)):
        m = month_start("tx_date")
        parts.append(
            sheet.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("tx_date").isNull()).alias("missing_date"),
                F.count_if(F.col("tx_date").isNotNull() & ~m.isin(list(months))).alias("out_of_period"),
            ).select(F.lit(stream).alias("stream"), "*")
        )
    return parts[0].unionByName(parts[1])


def unique_keys(deposits: DataFrame, withdrawals: DataFrame, fees: DataFrame) -> DataFrame:
    """Keys carried by more than one raw row of a stream; distinct_rows ignores landed_at."""
    def dupes(df: DataFrame, stream: str, key: str) -> DataFrame:
        rest = sorted(c for c in df.columns if c != "landed_at")
        g = df.groupBy(F.col(key).alias("key")).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*rest)).alias("distinct_rows")
        )
        return g.where(F.col("rows") > 1).select(F.lit(stream).alias("stream"), "key", "rows", "distinct_rows")

    return (
        dupes(deposits, "deposit", "transaction_id")
        .unionByName(dupes(withdrawals, "withdrawal", "transaction_id"))
        .unionByName(dupes(fees, "fee", "fee_id"))
    )


def row_conservation(b) -> DataFrame:
    """Per build stage: rows in, out, quarantined and dropped, and whether they conserve.

    Every number is counted on rows of its own, never derived from the others, so a row that is
    lost or doubled between two stages shows.
    """
    inp = b.inputs
    one = lambda df, stage, side: df.select(F.lit(stage).alias("stage"), F.lit(side).alias("side")).groupBy("stage", "side").agg(
        F.count(F.lit(1)).alias("n"))
    by_stream = lambda df, what, side: df.groupBy("stream").agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lit(what), "stream").alias("stage"), F.lit(side).alias("side"), "n")

    def replays(sheet: DataFrame, key: str, stream: str) -> DataFrame:
        again = sheet.groupBy(key).agg((F.count(F.lit(1)) - 1).alias("n"))
        return again.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit(f"dedup_{stream}").alias("stage"), F.lit("dropped").alias("side"), "n")

    sheets = (("deposit", inp.deposits, "transaction_id"), ("withdrawal", inp.withdrawals, "transaction_id"), ("fee", inp.fees, "fee_id"))
    is_fee = F.col("stream") == "fee"
    counts = [one(sheet, f"dedup_{stream}", "rows_in") for stream, sheet, _ in sheets]
    counts += [replays(sheet, key, stream) for stream, sheet, key in sheets]
    counts += [by_stream(b.reasoned, "dedup_", "rows_out"), by_stream(b.reasoned, "price_", "rows_in"), by_stream(b.priced, "price_", "rows_out"),
               by_stream(b.quarantined, "price_", "quarantined")]
    counts += [one(b.priced.where(~is_fee), "resolve", "rows_in"), one(b.resolved, "resolve", "rows_out"), one(b.unresolved, "resolve", "quarantined")]
    counts += [one(b.priced.where(is_fee), "attach", "rows_in"), one(b.unattached_fees, "attach", "quarantined"),
               b.fee_attach.agg(F.coalesce(F.sum("fee_count"), F.lit(0)).alias("n")).select(F.lit("attach").alias("stage"), F.lit("rows_out").alias("side"), "n")]
    for kind, source in (("group", inp.corporate_groups), ("company", inp.companies), ("counterparty", inp.counterparties)):
        counts += [one(source, f"entity_{kind}", "rows_in"), one(b.entities.where(F.col("entity_kind") == kind), f"entity_{kind}", "rows_out")]
    counts += [one(b.money_flow, "edge", "rows_in"), one(b.edges, "edge", "rows_out")]
    stages = [f"{what}_{stream}" for what in ("dedup", "price") for stream, _, _ in sheets] + [
        "resolve", "attach", "entity_group", "entity_company", "entity_counterparty", "edge"]
    every = b.spark.createDataFrame([(s,) for s in stages], "stage string")
    sides = ("rows_in", "rows_out", "quarantined", "dropped")
    found = reduce(DataFrame.unionByName, counts).groupBy("stage").agg(*[F.sum(F.when(F.col("side") == side, F.col("n"))).alias(side) for side in sides])
    out = every.join(found, "stage", "left").select("stage", *[F.coalesce(side, F.lit(0)).cast("bigint").alias(side) for side in sides])
    return out.withColumn("conserved", F.col("rows_out") + F.col("quarantined") + F.col("dropped") == F.col("rows_in"))


def money(column: str) -> Column:
    """A sum of money in decimals: many rows add no rounding error to it."""
    return F.sum(F.col(column).cast("decimal(38,8)")).cast("double")


def measure_reconciliation(b) -> DataFrame:
    """Count, volume and fee revenue of the resolved facts, the money flow and the edges, side by side.

    ``unattached`` is what priced facts without a place would add. It leaves ``ok`` alone and makes
    ``strict_ok`` false.
    """
    count = lambda: F.count(F.lit(1)).cast("double")
    keys = b.resolved.select(F.col("txn_type").alias("_tt"), F.col("fact_id").alias("_tid"))
    attached = b.priced_fees.join(keys, (F.col("txn_type") == F.col("_tt")) & (F.col("link_id") == F.col("_tid")), "left_semi")
    flow = (F.sum("txn_count").cast("double"), money("gbp_volume"), money("gbp_fee_revenue"))
    sums = (("facts", b.resolved, (count(), money("gbp_amount"), None)), ("facts", attached, (None, None, money("gbp_amount"))),
            ("money_flow", b.money_flow, flow), ("edge", b.edges, flow),
            ("unattached", b.unresolved, (count(), money("gbp_amount"), None)), ("unattached", b.unattached_fees, (None, None, money("gbp_amount"))))
    measures, sides = ("txn_count", "gbp_volume", "gbp_fee_revenue"), ("facts", "money_flow", "edge", "unattached")
    parts = []
    for side, rows, values in sums:
        found = rows.agg(*[v.alias(m) for m, v in zip(measures, values) if v is not None])
        parts.append(found.unpivot([], found.columns, "measure", "value").withColumn("side", F.lit(side)))
    table = reduce(DataFrame.unionByName, parts).groupBy("measure").agg(
        *[F.coalesce(F.sum(F.when(F.col("side") == side, F.col("value"))), F.lit(0.0)).alias(side) for side in sides])
    allowed = F.when(F.col("measure") == "txn_count", 0.0).otherwise(RECONCILE_TOLERANCE)
    agree = lambda side: F.abs(F.col("facts") - F.col(side)) <= allowed
    return table.withColumn("ok", agree("money_flow") & agree("edge")).withColumn(
        "strict_ok", F.col("ok") & (F.abs("unattached") <= RECONCILE_TOLERANCE))


def quarantine_ledger(b) -> DataFrame:
    """Quarantined rows by stream and reason (FX, amount, resolution and attachment)."""
    q1 = b.quarantined.select("stream", F.col("quarantine_reason").alias("reason"), "amount")
    q2 = b.unresolved.select("stream", F.col("resolve_reason").alias("reason"), "amount")
    q3 = b.unattached_fees.select("stream", F.lit("fee_unattached").alias("reason"), "amount")
    return q1.unionByName(q2).unionByName(q3).groupBy("stream", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount_ccy")
    )


def graph_integrity(nodes: DataFrame, edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Violations of the node and edge rules, counted on the network as it stands (0 everywhere when clean)."""
    def check(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(F.lit(name).alias("check"), "violations")

    ends = edges.select(F.explode(F.array("source_node_id", "target_node_id")).alias("node_id")).distinct()
    ids = nodes.select(F.col("node_id").alias("_n")).distinct()
    ends_of_nodes = ends.select(F.col("node_id").alias("_n"))
    inflow = F.col("direction") == "inflow"
    runs = lambda source, target: F.col("source_node_id").eqNullSafe(F.col(source)) & F.col("target_node_id").eqNullSafe(F.col(target))
    right = F.when(inflow, runs("counterpart_id", "focal_group_id")).otherwise(runs("focal_group_id", "counterpart_id"))
    kind = lambda is_kind: entities.where(is_kind).select("entity_id").distinct()
    groups = kind(F.col("entity_kind") == "group")
    alone = kind((F.col("entity_kind") == "counterparty") & F.col("is_standalone"))
    return reduce(DataFrame.unionByName, [
        check("endpoint_without_node", ends.join(ids, F.col("node_id").eqNullSafe(F.col("_n")), "left_anti")),
        check("duplicate_node", nodes.groupBy("node_id").count().where("count > 1")),
        check("node_without_edge", nodes.join(ends_of_nodes, F.col("node_id").eqNullSafe(F.col("_n")), "left_anti")),
        check("edge_without_company_name", edges.where(F.col("focal_company_name").isNull())),
        check("wrong_orientation", edges.where(~right)),
        check("id_collision", groups.join(alone, "entity_id")),
    ])


def drill_reconciliation(edges: DataFrame) -> DataFrame:
    """Per focal group: its total against the sum over its companies, and companies shared with other groups."""
    per_company = edges.groupBy("focal_group_id", "focal_company_id").agg(F.sum(F.col("gbp_volume").cast("decimal(38,8)")).alias("v"))
    groups_of_company = per_company.groupBy("focal_company_id").agg(
        F.countDistinct("focal_group_id").alias("_groups"))
    flagged = per_company.join(groups_of_company, "focal_company_id")
    per_group = edges.groupBy("focal_group_id").agg(money("gbp_volume").alias("group_gbp_volume"))
    comp = flagged.groupBy("focal_group_id").agg(
        F.sum("v").cast("double").alias("companies_gbp_volume"), F.count_if(F.col("_groups") > 1).alias("shared_companies")
    )
    out = per_group.join(comp, "focal_group_id", "left")
    return out.select(
        "focal_group_id",
        "group_gbp_volume",
        F.coalesce("companies_gbp_volume", F.lit(0.0)).alias("companies_gbp_volume"),
        F.coalesce("shared_companies", F.lit(0)).cast("bigint").alias("shared_companies"),
    ).withColumn(
        "ok",
        (F.abs(F.col("group_gbp_volume") - F.col("companies_gbp_volume")) <= DRILL_TOLERANCE)
        & (F.col("shared_companies") == 0),
    )


def rate_lineage_audit(reasoned: DataFrame, rate_dim: DataFrame) -> DataFrame:
    """Per stream: priced facts whose rate id is unknown, whose rate differs, or whose instant is outside it."""
    r = rate_dim.select(
        F.col("rate_id").alias("_rid"), F.col("rate").alias("_rate"), F.col("valid_from_ms").alias("_f"),
        F.col("valid_till_ms").alias("_t"),
    )
    j = reasoned.join(r, F.col("fx_rate_id") == F.col("_rid"), "left")
    has_id = F.col("fx_rate_id").isNotNull()
    has_rate = F.col("fx_rate").isNotNull()
    has_reason = F.col("fx_quarantine_reason").isNotNull()
    return j.groupBy("stream").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(has_rate).alias("priced"),
        F.count_if(has_id & F.col("_rid").isNull()).alias("unknown_rate_id"),
        F.count_if(has_id & F.col("_rid").isNotNull() & (F.col("fx_rate") != F.col("_rate"))).alias("rate_mismatch"),
        F.count_if(has_id & F.col("_rid").isNotNull()
                   & ((F.col("instant_ms") < F.col("_f")) | (F.col("instant_ms") >= F.col("_t")))).alias(
            "instant_outside"),
        F.count_if((F.col("currency") == "GBP") & has_id).alias("gbp_with_id"),
        F.count_if(~has_rate & ~has_reason).alias("neither"),
        F.count_if(has_rate & has_reason).alias("both"),
    )


def declared_counts(inputs: Inputs) -> DataFrame:
    """Declared record counts of JSON pages and rate files against what they deliver."""
    delivered = (
        inputs.companies.select(F.lit("company").alias("entity"), "export_id")
        .unionByName(inputs.corporate_groups.select(F.lit("group").alias("entity"), "export_id"))
        .groupBy("entity", "export_id")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    pages = inputs.json_exports.join(delivered, ["entity", "export_id"], "left").select(
        F.lit("records").alias("check"),
        F.col("export_id").alias("source_id"),
        F.col("recordCount").alias("declared"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
    )
    points = inputs.rate_points.groupBy("feed_id").agg(F.count(F.lit(1)).alias("actual"))
    feeds = inputs.rate_feeds.join(points, "feed_id", "left")
    p = feeds.select(F.lit("points").alias("check"), F.col("feed_id").alias("source_id"),
                     F.col("meta.rowCount").alias("declared"),
                     F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
    c = inputs.rate_feeds.select(F.lit("currencies").alias("check"), F.col("feed_id").alias("source_id"),
                                 F.col("meta.currencyCount").alias("declared"),
                                 F.coalesce(F.size("series_keys"), F.lit(0)).cast("bigint").alias("actual"))
    out = pages.unionByName(p).unionByName(c)
    return out.withColumn("matches", F.col("declared").eqNullSafe(F.col("actual")))


def referential_integrity(b) -> DataFrame:
    """Keys used by facts or dimensions that their dimension lacks, with how many rows refer to each."""
    inp = b.inputs
    txns = b.transactions
    comp_keys = inp.companies.select(F.col("dcId").try_cast("bigint").alias("_k")).where(F.col("_k").isNotNull())
    company = (
        txns.where(F.col("dc_id").isNotNull())
        .join(comp_keys, F.col("dc_id") == F.col("_k"), "left_anti")
        .groupBy(F.col("dc_id").cast("string").alias("id"))
        .agg(F.count(F.lit(1)).alias("refs"))
        .select(F.lit("company").alias("kind"), "id", "refs")
    )
    cp_ids = inp.counterparties.select(F.col("cp_id").alias("_cp"))
    counterparty = (
        txns.where(F.col("counterparty_id").isNotNull())
        .join(cp_ids, F.col("counterparty_id") == F.col("_cp"), "left_anti")
        .groupBy(F.col("counterparty_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("refs"))
        .select(F.lit("counterparty").alias("kind"), "id", "refs")
    )
    group_refs = inp.counterparties.select(F.col("group_id").alias("id")).unionByName(
        inp.companies.select(F.col("relationships.parentGroup.value").alias("id"))
    ).where(F.col("id").isNotNull())
    gids = inp.corporate_groups.select(F.col("groupId").alias("_g"))
    group = (
        group_refs.join(gids, F.col("id") == F.col("_g"), "left_anti")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("refs"))
        .select(F.lit("group").alias("kind"), "id", "refs")
    )
    tkeys = txns.select(F.col("txn_type").alias("_tt"), F.col("transaction_id").alias("_tid"))
    fee_link = (
        b.fees.join(tkeys, (F.col("fee_type") == F.col("_tt")) & (F.col("link_id") == F.col("_tid")), "left_anti")
        .groupBy(F.col("link_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("refs"))
        .select(F.lit("fee_link").alias("kind"), "id", "refs")
    )
    return company.unionByName(counterparty).unionByName(group).unionByName(fee_link)


def fail_unless(df: DataFrame, ok_condition, what: str) -> DataFrame:
    """The rows of a check, failing the job when any row breaks ``ok_condition``."""
    return fail_when(df, ~ok_condition, f"check failed: {what}")
