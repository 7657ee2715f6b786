"""Exchange-rate feeds: tuple decoding, the rate dimension and the as-of rate match.

A feed file carries, per currency, an unsorted list of positional tuples whose
field positions the file declares in ``meta.tuple.fieldOrder``. A tuple is a
rate (GBP per unit) valid on ``[validFrom, validTill)`` in epoch milliseconds.

The as-of rule: for a fact at instant t in currency c, only the point of c
with the greatest start at or before t is tried (ties: greater feed_id, then
greater ordinal), and it matches only if t is before its end. Equivalently,
each point governs the half-open span from its start to the next point's
start, and matches on that span clipped to its own end. Those effective spans
are disjoint per currency, which turns the as-of join into an equi-join on
(currency, time bucket) with a range residual: no window over the facts, so a
currency holding a large share of the facts does not become one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.columns import fail_when, with_successor

BASE_CURRENCY = "GBP"

# Names of the tuple fields as feeds declare them.
FIELD_RATE_ID = "rateId"
FIELD_FROM = "validFromEpochMs"
FIELD_TILL = "validTillEpochMs"
FIELD_RATE = "rateStr"
FIELD_MANTISSA = "rateMantissaE10"

# Bucket sizing for the as-of match: about this many points of a currency per
# fine bucket, and this many fine buckets per coarse bucket (used to find each
# point's successor without a window over a whole currency).
POINTS_PER_BUCKET = 2
FINE_PER_COARSE = 512
MIN_BUCKET_MS = 1_000

# Facts that cannot match are spread over this many negative buckets.
SPREAD_BUCKETS = 4096

# Width of a bucket for currencies of which no feed declares points.
DEFAULT_BUCKET_MS = 3_600_000


FIELDS = (
    ("rate_id", FIELD_RATE_ID),
    ("valid_from_ms", FIELD_FROM),
    ("valid_till_ms", FIELD_TILL),
    ("rate_text", FIELD_RATE),
    ("rate_mantissa_e10", FIELD_MANTISSA),
)
WHITESPACE = " \t\n\r\f"


def decode_points(points: DataFrame, feeds: DataFrame) -> DataFrame:
    """Typed rows of every rate tuple, located by its own feed's declared field order.

    Columns: currency, feed_id, ordinal, rate_id, valid_from_ms, valid_till_ms, rate,
    rate_mantissa_e10. Field positions are resolved once per feed (one row per feed file;
    the optimizer broadcasts it when its measured size allows), so each tuple only
    indexes its array. A tuple whose feed is
    missing or whose numeric field does not parse fails the job.
    """
    order = F.col("meta.tuple.fieldOrder")
    positions = feeds.select(
        "feed_id",
        F.lit(True).alias("_feed"),
        *[F.array_position(order, field).cast("int").alias(f"_p_{name}") for name, field in FIELDS],
    )
    joined = points.join(positions, "feed_id", "left")

    def field(name: str):
        pos = F.col(f"_p_{name}")
        return F.when(pos > 0, F.element_at(F.col("point"), pos))

    rate_text = F.btrim(F.btrim(field("rate_text"), F.lit(WHITESPACE)), F.lit('"'))
    rate = rate_text.try_cast("double")
    decoded = joined.select(
        "currency",
        "feed_id",
        "ordinal",
        "_feed",
        field("rate_id").try_cast("bigint").alias("rate_id"),
        field("valid_from_ms").try_cast("bigint").alias("valid_from_ms"),
        field("valid_till_ms").try_cast("bigint").alias("valid_till_ms"),
        F.when(~F.isnan(rate) & (F.abs(rate) != F.lit(float("inf"))), rate).alias("rate"),
        field("rate_mantissa_e10").try_cast("bigint").alias("rate_mantissa_e10"),
    )
    bad = (
        F.col("_feed").isNull()
        | F.col("rate_id").isNull()
        | F.col("valid_from_ms").isNull()
        | F.col("valid_till_ms").isNull()
        | F.col("rate").isNull()
        | F.col("rate_mantissa_e10").isNull()
    )
    msg = F.concat(
        F.lit("rate tuple cannot be decoded (missing feed or unparseable field): feed "),
        F.col("feed_id").cast("string"),
        F.lit(" currency "),
        F.coalesce(F.col("currency"), F.lit("null")),
        F.lit(" ordinal "),
        F.col("ordinal").cast("string"),
    )
    return fail_when(decoded, bad, msg).drop("_feed")


def rate_dimension(decoded: DataFrame) -> DataFrame:
    """One row per rate interval, with UTC timestamps; nothing clipped, merged or dropped."""
    return decoded.select(
        "currency",
        "rate_id",
        "valid_from_ms",
        "valid_till_ms",
        F.timestamp_millis("valid_from_ms").alias("valid_from"),
        F.timestamp_millis("valid_till_ms").alias("valid_till"),
        "rate",
    )


@dataclass(frozen=True)
class FeedSummary:
    """What the feed headers vouch for: coverage window, declared currencies, bucket widths.

    ``bucket_ms`` gives each declared currency a time-bucket width for the as-of match,
    sized from the feed's declared row count and coverage so that a bucket holds about
    POINTS_PER_BUCKET points. Declared counts only steer performance, never results.
    """

    coverage_from: int | None
    coverage_till: int | None
    known_currencies: tuple[str, ...]
    bucket_ms: dict[str, int] = field(default_factory=dict)

    def width(self, currency: Column) -> Column:
        """Bucket width of a currency column (a literal map of the declared codes)."""
        pairs = [x for k, v in sorted(self.bucket_ms.items()) for x in (F.lit(k), F.lit(v).cast("bigint"))]
        declared = F.element_at(F.create_map(*pairs), currency) if pairs else F.lit(None).cast("bigint")
        return F.when(currency != BASE_CURRENCY, F.coalesce(declared, F.lit(DEFAULT_BUCKET_MS).cast("bigint")))


def feed_summary(feeds: DataFrame) -> FeedSummary:
    """Coverage = [smallest fromEpochMs, largest tillEpochMs); known = every series key.

    The headers are summed up by currency in Spark; one row for each currency code comes back.
    """
    headers = feeds.select(
        F.col("meta.coverage.fromEpochMs").alias("f"), F.col("meta.coverage.tillEpochMs").alias("t"),
        F.coalesce("meta.rowCount", F.lit(0)).alias("n"), F.array_compact(F.coalesce("series_keys", F.array())).alias("codes"))
    points = F.greatest(F.lit(1), F.floor(F.col("n") / F.size("codes")))
    span = F.greatest(F.lit(0), F.coalesce(F.col("t") - F.col("f"), F.lit(0)))
    width = F.when(span > 0, F.greatest(F.lit(MIN_BUCKET_MS), F.floor(POINTS_PER_BUCKET * span / points))).otherwise(DEFAULT_BUCKET_MS)
    rows = headers.withColumn("width", F.when(F.size("codes") > 0, width)).select("f", "t", "width", F.explode_outer("codes").alias("code")).groupBy(
        "code").agg(F.min("f").alias("f"), F.max("t").alias("t"), F.min("width").cast("bigint").alias("width")).collect()
    widths = {r["code"]: r["width"] for r in rows if r["code"] is not None}
    return FeedSummary(min((r["f"] for r in rows if r["f"] is not None), default=None),
                       max((r["t"] for r in rows if r["t"] is not None), default=None), tuple(sorted(widths)), widths)


def rate_successors(decoded: DataFrame, summary: FeedSummary) -> DataFrame:
    """Rate points with ``next_start``: the start of the next point of the
    currency in (start, feed_id, ordinal) order, null for the last-starting point.

    The successor is found per coarse time bucket (``with_successor``), so no task holds
    a whole currency.
    """
    known = decoded.where(F.col("currency") != BASE_CURRENCY)
    coarse = summary.width(F.col("currency")) * F.lit(FINE_PER_COARSE).cast("bigint")
    return with_successor(known, ["currency"], ["valid_from_ms", "feed_id", "ordinal"], "valid_from_ms",
                          F.floor(F.col("valid_from_ms") / coarse), "next_start")


def last_points(successors: DataFrame) -> DataFrame:
    """Each currency's last-starting point (one row per declared currency with points)."""
    return successors.where(F.col("next_start").isNull()).select(
        "currency",
        F.col("valid_from_ms").alias("last_from_ms"),
        F.col("valid_till_ms").alias("last_till_ms"),
        F.col("rate_id").alias("last_rate_id"),
        F.col("rate").alias("last_rate"),
    )


def governing_spans(successors: DataFrame, summary: FeedSummary) -> DataFrame:
    """Each point's effective span [valid_from_ms, effective_till_ms), exploded to fine buckets.

    ``effective_till = least(valid_till, next start)``. The last-starting point of each
    currency is left out (it is matched through ``last_points``), so every span here
    ends at or before that point's start and the explosion is bounded by the span of
    starts.

    Columns: currency, bucket, valid_from_ms, effective_till_ms, rate_id, valid_till_ms, rate.
    """
    width = summary.width(F.col("currency"))
    spans = successors.where(F.col("next_start").isNotNull()).select(
        "currency",
        width.alias("bucket_ms"),
        "valid_from_ms",
        F.least(F.col("valid_till_ms"), F.col("next_start")).alias("effective_till_ms"),
        "rate_id",
        "valid_till_ms",
        "rate",
    )
    spans = spans.where(F.col("effective_till_ms") > F.col("valid_from_ms"))
    return spans.select(
        "currency",
        F.explode(
            F.sequence(
                F.expr("valid_from_ms div bucket_ms"),
                F.expr("(effective_till_ms - 1) div bucket_ms"),
            )
        ).alias("bucket"),
        "valid_from_ms",
        "effective_till_ms",
        "rate_id",
        "valid_till_ms",
        "rate",
    )


def asof_match(
    facts: DataFrame,
    spans: DataFrame,
    lasts: DataFrame,
    summary: FeedSummary,
    currency_col: str = "currency",
    instant_col: str = "instant_ms",
    identity_cols: tuple[str, ...] = ("stream", "fact_id"),
) -> DataFrame:
    """Left-join each fact to the one rate point governing its instant (null if none matches).

    Adds match_rate_id, match_from_ms, match_till_ms, match_rate. Exactly one output row
    per input row. Facts get their currency's bucket width from the feed summary and its
    last point from ``lasts`` (one row per currency),
    then join the fine-bucket spans on (currency, bucket);
    that join is left to the optimizer (broadcast when the spans are small, otherwise
    a shuffle on a time-bucketed key that spreads a hot currency over many tasks).
    Facts that cannot match (base currency, unknown or null currency, null instant)
    get a negative bucket spread by a hash of their identity, so they do not all
    land in one shuffle partition.
    """
    pl = lasts.select(F.col("currency").alias("_pc"), "last_from_ms", "last_till_ms", "last_rate_id", "last_rate")
    f = facts.join(pl, F.col(currency_col) == F.col("_pc"), "left")
    f = f.withColumn("bucket_ms", summary.width(F.col(currency_col)))
    spread = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in identity_cols]), F.lit(SPREAD_BUCKETS))
    f = f.withColumn("_bucket", F.coalesce(F.expr(f"{instant_col} div bucket_ms"), spread))
    s = spans.select(
        F.col("currency").alias("_sc"),
        F.col("bucket").alias("_sb"),
        F.col("valid_from_ms").alias("_s_from"),
        F.col("effective_till_ms").alias("_s_eff"),
        F.col("valid_till_ms").alias("_s_till"),
        F.col("rate_id").alias("_s_id"),
        F.col("rate").alias("_s_rate"),
    )
    cond = (
        (F.col(currency_col) == F.col("_sc"))
        & (F.col("_bucket") == F.col("_sb"))
        & (F.col("_s_from") <= F.col(instant_col))
        & (F.col(instant_col) < F.col("_s_eff"))
    )
    j = f.join(s, cond, "left")
    t = F.col(instant_col)
    on_last = t >= F.col("last_from_ms")
    last_ok = on_last & (t < F.col("last_till_ms"))
    j = (
        j.withColumn("match_rate_id", F.when(on_last, F.when(last_ok, F.col("last_rate_id"))).otherwise(F.col("_s_id")))
        .withColumn("match_from_ms", F.when(on_last, F.when(last_ok, F.col("last_from_ms"))).otherwise(F.col("_s_from")))
        .withColumn("match_till_ms", F.when(on_last, F.when(last_ok, F.col("last_till_ms"))).otherwise(F.col("_s_till")))
        .withColumn("match_rate", F.when(on_last, F.when(last_ok, F.col("last_rate"))).otherwise(F.col("_s_rate")))
    )
    return j.drop("_pc", "bucket_ms", "last_from_ms", "last_till_ms", "last_rate_id", "last_rate", "_bucket",
                  "_sc", "_sb", "_s_from", "_s_eff", "_s_till", "_s_id", "_s_rate")
