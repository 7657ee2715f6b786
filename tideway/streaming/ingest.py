"""Streaming ingest of transactions and fees, and the money-flow table kept current from it.

Arrivals are rows of the three sheets tagged with their stream ('deposit',
'withdrawal', 'fee'), read as a file stream in landing order. Each micro-batch
is handled in ``foreachBatch``:

1. keep the earliest landing per identity within the batch, then anti-join against the
   identities already stored: a replay is ignored however late it lands, and a new row
   is stored however late it lands;
2. append the new rows to the stored facts (transactions by stream and month);
3. for the money-flow job, price only the new facts, append them to the priced
   and quarantine tables, and recompute every touched month from the stored
   priced facts, overwriting just those month partitions.

Every write anti-joins against its own target or overwrites whole partitions,
so re-running a batch after a failure (the checkpoint replays it) adds nothing
twice and never adds deltas.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tideway.operators import facts as fct
from tideway.operators import pricing as prc
from tideway.plans.build import Build
from tideway.plans.warehouse import month_rows as _month_rows
from tideway.session import new_run_dir
from tideway.sources.inputs import schema_of
from tideway.sources.stored import Store, stored_table


def _columns(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]


def arrival_schema() -> T.StructType:
    """stream + every transaction column + the fee-only columns (landed_at shared)."""
    fields = [T.StructField("stream", T.StringType())] + list(schema_of("deposits").fields)
    names = {f.name for f in fields}
    fields += [f for f in schema_of("fees").fields if f.name not in names]
    return T.StructType(fields)


def arrivals(deposits: DataFrame, withdrawals: DataFrame, fees: DataFrame) -> DataFrame:
    """The three sheets as one arrival frame in the arrival schema."""
    schema = arrival_schema()

    def tagged(df: DataFrame, stream: str) -> DataFrame:
        return df.select(*[
            (F.lit(stream) if f.name == "stream" else F.col(f.name) if f.name in df.columns
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])

    return tagged(deposits, "deposit").unionByName(tagged(withdrawals, "withdrawal")).unionByName(tagged(fees, "fee"))


def read_arrivals(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The arrival files under ``source`` as a stream, a few files per micro-batch, oldest first."""
    return (spark.readStream.schema(arrival_schema()).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def _not_stored(df: DataFrame, keys: list[str], *paths: str) -> DataFrame:
    """Rows whose keys none of the tables at ``paths`` holds yet.

    The stored keys are first reduced to those of ``df``, so that a small batch is sent to the
    stored rows and these are not shuffled to meet it.
    """
    stored = [t.select(*keys) for t in (stored_table(df.sparkSession, p) for p in paths) if t is not None]
    if not stored:
        return df
    return df.join(reduce(DataFrame.unionByName, stored).join(df.select(*keys), keys, "left_semi"), keys, "left_anti")


def _append_new(df: DataFrame, path: str, keys: list[str], partition_by: tuple[str, ...] = ()) -> None:
    """Append rows whose keys the table at ``path`` does not hold yet."""
    _not_stored(df, keys, path).write.mode("append").partitionBy(*partition_by).parquet(path)


def batch_facts(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Earliest landing per identity within one micro-batch: (transactions, fees)."""
    txn_cols, fee_cols = _columns("deposits"), _columns("fees")
    dep = batch.where(F.col("stream") == "deposit").select(*txn_cols)
    wd = batch.where(F.col("stream") == "withdrawal").select(*txn_cols)
    fee_rows = batch.where(F.col("stream") == "fee").select(*fee_cols)
    return fct.transactions(dep, wd), fct.fees(fee_rows)


def store_facts(txns: DataFrame, fees: DataFrame, store: str) -> None:
    """Append identities not stored yet: transactions by stream and month, fees as they come."""
    _append_new(txns, os.path.join(store, "transactions"), ["stream", "transaction_id"], ("stream", "month"))
    _append_new(fees, os.path.join(store, "fees"), ["fee_id"])


def stored_identities(spark: SparkSession, store: str) -> DataFrame:
    """Stored facts: stream, fact_id, month (null for fees) and landed_at of the kept row."""
    t = spark.read.parquet(os.path.join(store, "transactions")).select(
        "stream", F.col("transaction_id").alias("fact_id"), "month", "landed_at")
    f = spark.read.parquet(os.path.join(store, "fees")).select(
        F.lit("fee").alias("stream"), F.col("fee_id").alias("fact_id"), F.lit(None).cast("date").alias("month"),
        "landed_at")
    return t.unionByName(f)


def start_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                 files_per_batch: int = 1) -> StreamingQuery:
    """Run the replay-free ingest over every arrival file present now (available-now trigger)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store_facts(*batch_facts(batch), store)

    return (
        read_arrivals(spark, source, files_per_batch).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# -- money flow ------------------------------------------------------------------------------
PRICED_KEYS = ["stream", "fact_id"]


def refresh_months(spark: SparkSession, root: str, warehouse: str, months: list) -> None:
    """Recompute money flow for ``months`` from the stored priced facts; overwrite those partitions."""
    if not months:
        return
    priced = stored_table(spark, os.path.join(warehouse, "priced"))
    if priced is None:
        return
    rows = _month_rows(priced, months)
    b = Build(spark, root)
    b.provide("priced", rows)
    store = Store(spark, warehouse)
    store.replace("money_flow", b.money_flow, ("month",), F.col("month").isin(months))
    store.publish()


def price_batch(spark: SparkSession, static: Build, warehouse: str, txns: DataFrame, fees: DataFrame) -> list:
    """Price the batch's facts not priced before; store them; return the months they touch.

    ``static`` holds the rate side (spans, last points, coverage), written once per run. The priced
    batch is written before it is split: a cached one would be computed anew as soon as one of the
    tables that it was compared with changes.
    """
    tables = [os.path.join(warehouse, p) for p in ("priced", "quarantine")]
    new = _not_stored(fct.facts(txns, fees), PRICED_KEYS, *tables).persist()
    batch = new_run_dir(spark, "priced-batch")
    prc.fx_reason(static.match(new), static.feed_summary).write.parquet(batch)
    new.unpersist()
    reasoned = spark.read.parquet(batch)
    prc.priced(reasoned).write.mode("append").partitionBy("stream", "month").parquet(tables[0])
    prc.quarantined(reasoned).write.mode("append").partitionBy("stream").parquet(tables[1])
    txn_months = txns.where(F.col("month").isNotNull()).select("month")
    priced_now = stored_table(spark, os.path.join(warehouse, "priced"))
    if priced_now is None:
        return []
    priced_txns = priced_now.where(F.col("stream") != "fee")
    fee_months = fees.select("fee_type", "link_id").join(
        priced_txns.select(F.col("txn_type").alias("fee_type"), F.col("fact_id").alias("link_id"), "month"),
        ["fee_type", "link_id"]).select("month")
    return [r["month"] for r in txn_months.unionByName(fee_months).distinct().collect()]


def start_money_flow(spark: SparkSession, root: str, source: str, warehouse: str, checkpoint: str,
                     files_per_batch: int = 1) -> StreamingQuery:
    """Keep ``warehouse/money_flow`` current from the arrival stream (rates and entities static)."""
    static = Build(spark, root, materialize=("rate_successors", "rate_spans", "last_points"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        txns, fees = (facts.persist() for facts in batch_facts(batch))
        months = price_batch(spark, static, warehouse, txns, fees)
        store_facts(txns, fees, os.path.join(warehouse, "facts"))
        refresh_months(spark, root, warehouse, months)
        txns.unpersist()
        fees.unpersist()

    return (
        read_arrivals(spark, source, files_per_batch).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
