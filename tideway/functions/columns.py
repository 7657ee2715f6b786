"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Time of day as HH:mm:ss with an optional fraction of one to three digits.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.([0-9]{1,3}))?$"

_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day_ms(time_text: Column | str) -> Column:
    """Milliseconds since midnight of an ``HH:mm:ss[.fff]`` string; null if it does not parse."""
    t = col_or_name(time_text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIME_OF_DAY_PATTERN, i)

    frac = F.rpad(part(5), 3, "0")
    millis = (
        part(1).cast("bigint") * 3_600_000
        + part(2).cast("bigint") * 60_000
        + part(3).cast("bigint") * 1_000
        + F.when(part(5) == "", F.lit(0)).otherwise(frac.cast("bigint"))
    )
    return F.when(t.rlike(TIME_OF_DAY_PATTERN), millis)


def day_epoch_ms(day: Column | str) -> Column:
    """UTC epoch milliseconds of midnight of a date or naive timestamp's calendar day."""
    return F.unix_date(col_or_name(day).cast("date")).cast("bigint") * F.lit(MS_PER_DAY)


def naive_epoch_ms(ts: Column | str) -> Column:
    """UTC epoch milliseconds of a naive (zone-less) timestamp, independent of the session zone."""
    return F.timestamp_diff("MILLISECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col_or_name(ts))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col_or_name(day).cast("date"), "month")


def sorted_set(*items: Column) -> Column:
    """Ascending array of the non-null items, without repeats."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))


def fail_when(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Keep every row, but make the job fail at run time when ``condition`` holds on a row.

    The check rides inside the plan as a filter, so it costs no extra pass and cannot be
    pruned away by the optimizer.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(condition, F.raise_error(msg)).otherwise(F.lit(True)))


def zero_if_null(c: Column | str, zero=0) -> Column:
    return F.coalesce(col_or_name(c), F.lit(zero))


def with_successor(df: DataFrame, partition: list[str], order: list[str], value: str, bucket: Column,
                   out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row in ``order`` within ``partition`` (null on the last row).

    ``bucket`` must never decrease along ``order``. Rows are ordered inside each
    (partition, bucket) window, and only the last row of each bucket looks up the
    first value of the next non-empty bucket (one small row per bucket), so a
    partition key holding a large share of the rows is still spread over many tasks.
    ``value`` must not be null.
    """
    d = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*partition, "_bucket").orderBy(*order)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumn("_next", F.lead(value).over(inside)).withColumn("_bucket_first", F.first(value).over(whole))
    inner = d.where(F.col("_next").isNotNull()).withColumn(out, F.col("_next"))
    lasts = d.where(F.col("_next").isNull()).withColumn(
        out, F.lead("_bucket_first").over(Window.partitionBy(*partition).orderBy("_bucket"))
    )
    return inner.unionByName(lasts).drop("_bucket", "_next", "_bucket_first")
