"""Connected components of a table of links, by repeated contraction.

In each round every node moves to the neighbour with the least random priority of that round (or
stays), and links between the nodes that are left go on to the next. Priorities are drawn anew,
so long chains shrink as fast as dense groups. Only tables move; no node needs its neighbours in
one place. Every round is written to the shared folder, which keeps plans short and survives the
loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.session import new_run_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every node in the links ``a, b``.

    Self-links, repeated links and links with a null end have no effect.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    ordered = lambda table: table.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = written(ordered(links), "links-0")
    moves = []
    while not links.isEmpty():
        k = len(moves) + 1
        priority = lambda node, k=k: F.struct(F.xxhash64(node, F.lit(k)).alias("p"), F.col(node).alias("node"))
        both = links.select(F.col("a").alias("id"), priority("a").alias("own"), priority("b").alias("next")).union(
            links.select(F.col("b"), priority("b"), priority("a")))
        moves.append(written(both.groupBy("id").agg(F.least(F.min("own"), F.min("next"))["node"].alias("to")), f"moves-{k}"))
        for end in ("a", "b"):
            links = links.join(moves[-1].withColumnRenamed("id", end), end).drop(end).withColumnRenamed("to", end)
        links = written(ordered(links), f"links-{k}")
    if not moves:
        return spark.createDataFrame([], "id long, component_id long")
    ends = moves[0]
    for later in moves[1:]:
        ends = ends.join(later.select(F.col("id").alias("to"), F.col("to").alias("then")), "to", "left").select(
            "id", F.coalesce("then", "to").alias("to"))
    ends = written(ends, "ends")
    smallest = ends.groupBy("to").agg(F.min("id").alias("component_id"))
    return ends.join(smallest, "to").select("id", "component_id")
