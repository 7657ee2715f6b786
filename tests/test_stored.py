"""Tables that lose rows, hold none, or take in late ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tables import point, small_world, txn, write_inputs
from tideway.plans.build import Build
from tideway.session import new_run_dir
from tideway.sources.inputs import Inputs
from tideway.sources.stored import MissingTable, Store
from tideway.streaming.ingest import arrivals, start_ingest


def rows_of(store, name="t"):
    return sorted(tuple(r) for r in store.table(name).select("n", "part").collect())


def test_replaced_partitions_lose_their_old_rows(spark):
    store = Store(spark, new_run_dir(spark, "partitions"))
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, None, 1), (4, "c", 2)], "n int, part string, other int")
    store.write("t", rows, ("part",))
    scope = F.col("part").isNull() | F.col("part").isin("a", "b")
    back = store.replace("t", rows.where("n = 2").withColumn("n", F.lit(9)), ("part",), scope)
    assert sorted(r.n for r in back.collect()) == [4, 9]
    assert sorted(r.n for r in store.append("t", rows.where("n = 3"), ("part",)).collect()) == [3, 4, 9]


def test_tables_without_rows_can_be_read(spark):
    store = Store(spark, new_run_dir(spark, "empty"))
    with pytest.raises(MissingTable):
        store.table("t")
    none = spark.createDataFrame([], "n int, part string")
    assert store.write("t", none, ("part",)).count() == 0
    assert store.replace("t", none, ("part",), F.lit(True)).count() == 0
    assert store.replace("new", none, ("part",), F.lit(True)).columns == ["n", "part"]


def test_only_published_tables_are_seen_and_all_at_once(spark):
    path = new_run_dir(spark, "published")
    first, row = Store(spark, path), lambda n: spark.createDataFrame([(n, "a")], "n int, part string")
    first.write("t", row(1), ("part",))
    first.write("other", row(1))
    assert "t" not in Store(spark, path)
    first.publish()

    broken = Store(spark, path)
    broken.write("other", row(2))
    with pytest.raises(Exception, match="stop"):
        broken.write("t", row(2).withColumn("n", F.raise_error(F.lit("stop")).cast("int")), ("part",))
    assert rows_of(Store(spark, path)) == rows_of(Store(spark, path), "other") == [(1, "a")]

    again = Store(spark, path)
    own = again.write("t", again.table("t").withColumn("n", F.col("n") + 10), ("part",))  # a table may be rewritten from itself
    again.write("other", row(3))
    assert own.count() == 1
    again.publish("t")
    assert rows_of(Store(spark, path)) == [(11, "a")] and rows_of(Store(spark, path), "other") == [(1, "a")]


def test_rows_that_land_weeks_late_are_stored_and_replays_are_not(spark):
    day = dt.date(2025, 8, 1)
    row = lambda name, landed: txn(name, 1, "cp", day, "10:00:00", "EUR", 5.0, landed=landed)
    source, store = new_run_dir(spark, "arrivals"), new_run_dir(spark, "store")
    early, late = dt.datetime(2025, 9, 30), dt.datetime(2025, 8, 2)
    for batch in ([row("new", early)], [row("late", late), row("new", dt.datetime(2025, 11, 1))]):
        inputs = Inputs(spark, write_inputs(spark, {"deposits": batch}))
        arrivals(inputs.deposits, inputs.withdrawals, inputs.fees).coalesce(1).write.mode("append").parquet(source)
        start_ingest(spark, source, store, f"{store}-checkpoint").awaitTermination()
    rows = spark.read.parquet(f"{store}/transactions").collect()
    assert {(r.transaction_id, r.landed_at) for r in rows} == {("new", early), ("late", late)}


def test_written_rate_stages_do_not_read_the_points_again(spark):
    root = small_world(spark, rate_points=[{"currency": "EUR", "feed_id": 1, "ordinal": n, "point": point(n, n * 100, n * 100 + 100, 0.8)} for n in range(5)])
    stages = ("rate_successors", "rate_spans", "last_points")
    plain, written = Build(spark, root), Build(spark, root, materialize=stages)
    for name in stages:
        assert not any("rate_points" in file for file in getattr(written, name).inputFiles()), name
        assert sorted(getattr(written, name).collect()) == sorted(getattr(plain, name).collect()), name
