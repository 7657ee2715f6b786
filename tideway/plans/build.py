"""The warehouse as one lazy graph of stages over the raw inputs.

``Build`` wires the stage functions of ``tideway.operators`` together. Every
attribute is a lazy DataFrame (built once per ``Build``), so a query touches
only the stages it needs and Spark plans each query as a whole. One small
summary of the feed headers is gathered on the driver when first needed: the
coverage window, the declared currencies (whose count bounds the broadcast
per-currency table of the as-of match) and per-currency bucket widths.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators import entities as ent
from tideway.operators import facts as fct
from tideway.operators import flows as flw
from tideway.operators import graph as grf
from tideway.operators import ledger as ldg
from tideway.operators import pricing as prc
from tideway.operators import rates as rts
from tideway.session import new_run_dir
from tideway.sources.inputs import Inputs


class Build:
    """All warehouse stages for the inputs under ``root``.

    ``strict`` makes unresolved priced transactions and unattached priced fees fail
    the reconciliation checks instead of being quarantined.

    ``materialize`` names stages (for example ``"reasoned"`` or ``"edges"``) to write
    once to the cluster-shared folder and read back. Queries that use a stage in
    several branches then plan and run against the written table instead of
    recomputing (and re-analysing) the whole chain in each branch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict: bool = False,
        inputs: Inputs | None = None,
        materialize: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.root = root
        self.strict = strict
        self.inputs = inputs or Inputs(spark, root)
        self.materialize = set(materialize)

    def provide(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example a table just written) as the stage ``name`` from now on."""
        self.__dict__[name] = df

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.materialize:
            return df
        path = new_run_dir(self.spark, f"stage-{name}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # -- facts -------------------------------------------------------------------------
    @cached_property
    def transactions(self) -> DataFrame:
        return fct.transactions(self.inputs.deposits, self.inputs.withdrawals)

    @cached_property
    def fees(self) -> DataFrame:
        return fct.fees(self.inputs.fees)

    @cached_property
    def facts(self) -> DataFrame:
        return fct.facts(self.transactions, self.fees)

    # -- rates -------------------------------------------------------------------------
    @cached_property
    def rate_points(self) -> DataFrame:
        return rts.decode_points(self.inputs.rate_points, self.inputs.rate_feeds)

    @cached_property
    def rate_dimension(self) -> DataFrame:
        return rts.rate_dimension(self.rate_points)

    @cached_property
    def feed_summary(self) -> rts.FeedSummary:
        return rts.feed_summary(self.inputs.rate_feeds)

    @cached_property
    def rate_successors(self) -> DataFrame:
        return self._stage("rate_successors", rts.rate_successors(self.rate_points, self.feed_summary))

    @cached_property
    def last_points(self) -> DataFrame:
        return self._stage("last_points", rts.last_points(self.rate_successors))

    @cached_property
    def rate_spans(self) -> DataFrame:
        return self._stage("rate_spans", rts.governing_spans(self.rate_successors, self.feed_summary))

    def match(self, facts: DataFrame) -> DataFrame:
        """As-of match for any fact frame (stream, fact_id, currency, instant_ms, ...).

        Facts that no rate can match (base currency, unknown instant) take part with null match
        columns, spread over the tasks: to set them apart would compute all facts twice.
        """
        return rts.asof_match(facts, self.rate_spans, self.last_points, self.feed_summary)

    @cached_property
    def matched(self) -> DataFrame:
        return self.match(self.facts)

    # -- pricing -----------------------------------------------------------------------
    @cached_property
    def reasoned(self) -> DataFrame:
        return self._stage("reasoned", prc.fx_reason(self.matched, self.feed_summary))

    @cached_property
    def priced(self) -> DataFrame:
        return prc.priced(self.reasoned)

    @cached_property
    def quarantined(self) -> DataFrame:
        return prc.quarantined(self.reasoned)

    @cached_property
    def priced_transactions(self) -> DataFrame:
        return self.priced.where(F.col("stream") != "fee")

    @cached_property
    def priced_fees(self) -> DataFrame:
        return self.priced.where(F.col("stream") == "fee")

    # -- entities ----------------------------------------------------------------------
    @cached_property
    def counterparties(self) -> DataFrame:
        return ent.counterparty_resolve(self.inputs.counterparties, self.inputs.companies)

    @cached_property
    def entities(self) -> DataFrame:
        return ent.entity_dimension(self.inputs.corporate_groups, self.inputs.companies, self.counterparties)

    # -- flows -------------------------------------------------------------------------
    @cached_property
    def resolution(self) -> DataFrame:
        return self._stage("resolution", flw.resolve_transactions(self.priced_transactions, self.inputs.companies, self.counterparties))

    @cached_property
    def resolved(self) -> DataFrame:
        return self.resolution.where(F.col("resolve_reason").isNull()).drop("resolve_reason")

    @cached_property
    def unresolved(self) -> DataFrame:
        return self.resolution.where(F.col("resolve_reason").isNotNull())

    @cached_property
    def fee_attach(self) -> DataFrame:
        return flw.fee_attach(self.resolved, self.priced_fees)

    @cached_property
    def unattached_fees(self) -> DataFrame:
        return flw.unattached_fees(self.priced_fees, self.resolved)

    @cached_property
    def money_flow(self) -> DataFrame:
        return self._stage("money_flow", flw.money_flow(self.resolved, self.priced_fees))

    @cached_property
    def ledger(self) -> DataFrame:
        """Every fact with its outcome and the money-flow row in which it counts."""
        again = ldg.replays(self.inputs.deposits, self.inputs.withdrawals, self.inputs.fees)
        return ldg.fact_ledger(self.quarantined, self.resolution, self.priced_fees, again)

    # -- graph -------------------------------------------------------------------------
    @cached_property
    def endpoints(self) -> DataFrame:
        return grf.edge_endpoints(self.money_flow)

    @cached_property
    def nodes(self) -> DataFrame:
        # Edges carry the same endpoints as the flows; when edges are written once,
        # nodes read them instead of recomputing the flows.
        flows = self.edges if "edges" in self.materialize else self.money_flow
        return self._stage("nodes", grf.graph_nodes(self.entities, flows))

    @cached_property
    def edges(self) -> DataFrame:
        return self._stage("edges", grf.graph_edges(self.money_flow, self.inputs.companies))

    @cached_property
    def drawn_nodes(self) -> DataFrame:
        """The nodes as they come out, for checks that count violations instead of failing on the first."""
        return grf.graph_nodes(self.entities, self.money_flow, strict=False)

    @cached_property
    def drawn_edges(self) -> DataFrame:
        return grf.graph_edges(self.money_flow, self.inputs.companies, strict=False)
