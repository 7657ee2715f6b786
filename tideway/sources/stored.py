"""Tables that the library writes and reads again, also while they hold no rows.

A ``Store`` holds the tables of one warehouse. Every run writes to folders of its own, and one short
line in a log, added at the end, makes all its tables visible together. A run that breaks off leaves
the tables of the run before as they were. Nothing is ever deleted: folders that the last line of the
log does not name are free to go whenever no job reads them any more.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
LOG_SCHEMA = "number long, tables string"


class MissingTable(LookupError):
    """A table that a job builds on has never been published."""


class LostRows(RuntimeError):
    """A table holds another number of rows than its job wrote."""


class Store:
    """Named tables under ``root``; one job at a time may change them.

    ``write`` and ``replace`` return the new table at once, but others see it after ``publish`` only.
    For each table the log keeps its schema and the rows in each of its folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.number, self.published = self._last()
        self.staged: dict[str, dict] = {}

    def _last(self) -> tuple[int, dict[str, dict]]:
        try:
            last = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/published").orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return (last.number, json.loads(last.tables)) if last else (0, {})

    def _entry(self, name: str) -> dict | None:
        return self.staged.get(name) or self.published.get(name)

    def __contains__(self, name: str) -> bool:
        return self._entry(name) is not None

    def rows(self, name: str) -> dict[str, int]:
        """How many rows were written to each folder of a table; a folder's name holds its partition values."""
        return dict(self._entry(name)["folders"]) if name in self else {}

    def table(self, name: str) -> DataFrame:
        """The table as this run has written it, or else as it was published last."""
        if name not in self:
            raise MissingTable(f"{self.root} has no table {name!r}")
        entry = self._entry(name)
        schema = T.StructType.fromJson(entry["schema"])
        if not entry["folders"]:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        found = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{f}" for f in entry["folders"]])
        return found.select(schema.names)

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write all rows of a table anew; ``df`` may read the table itself."""
        self.staged[name] = {"schema": df.schema.jsonValue(), "folders": self._put(name, df, partition_by)}
        return self.table(name)

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...], scope: Column) -> DataFrame:
        """Write the partitions in which ``scope`` holds anew; all others keep their files.

        Partitions of the scope that get no rows become empty. The rows of ``df`` must lie within it.
        """
        kept = self._outside(name, partition_by, scope)
        schema = self._entry(name)["schema"] if name in self else df.schema.jsonValue()
        rows = df.select(T.StructType.fromJson(schema).names)
        self.staged[name] = {"schema": schema, "folders": kept | self._put(name, rows, partition_by)}
        return self.table(name)

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Add rows to a table (which must be partitioned in the same way) without touching those it holds."""
        schema = self._entry(name)["schema"] if name in self else df.schema.jsonValue()
        rows = df.select(T.StructType.fromJson(schema).names)
        self.staged[name] = {"schema": schema, "folders": self.rows(name) | self._put(name, rows, partition_by)}
        return self.table(name)

    def _put(self, name: str, df: DataFrame, partition_by: tuple[str, ...]) -> dict[str, int]:
        run, counter = f"run={uuid.uuid4().hex[:12]}", Observation()
        folder = f"{self.root}/{name}/{run}"
        df.observe(counter, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).parquet(folder)
        stored = self.spark.read.schema(df.schema).parquet(folder).groupBy(*partition_by).count().collect()
        if sum(r["count"] for r in stored) != counter.get["rows"]:
            raise LostRows(f"{folder} holds {sum(r['count'] for r in stored)} rows, but {counter.get['rows']} were written")
        named = lambda row: "/".join([run, *(f"{c}={NO_VALUE if row[c] is None else row[c]}" for c in partition_by)])
        return {named(r): r["count"] for r in stored if r["count"]}

    def _outside(self, name: str, partition_by: tuple[str, ...], scope: Column) -> dict[str, int]:
        folders = self.rows(name)
        if not folders:
            return {}
        schema = T.StructType.fromJson(self._entry(name)["schema"])
        values = [(f, *(None if v == NO_VALUE else v for v in (part.partition("=")[2] for part in f.split("/")[1:]))) for f in folders]
        typed = self.spark.createDataFrame(values, ", ".join(["folder string", *(f"`{c}` string" for c in partition_by)])).select(
            "folder", *[F.col(c).cast(schema[c].dataType).alias(c) for c in partition_by])
        return {r.folder: folders[r.folder] for r in typed.where(~F.coalesce(scope, F.lit(False))).collect()}

    def publish(self, *names: str) -> None:
        """Make the tables that this run has written (all, or those named) visible together."""
        chosen = {n: e for n, e in self.staged.items() if not names or n in names}
        tables = self.published | chosen
        line = self.spark.createDataFrame([(self.number + 1, json.dumps(tables))], LOG_SCHEMA)
        line.coalesce(1).write.mode("append").json(f"{self.root}/published")
        self.number, self.published = self.number + 1, tables
        self.staged = {n: e for n, e in self.staged.items() if n not in chosen}


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing or nothing but empty batches has been written."""
    try:
        table = spark.read.parquet(path)
        # A month of which only null has been stored so far would be read without a type.
        month = lambda f: T.StructField(f.name, T.DateType()) if isinstance(f.dataType, T.NullType) else f
        return spark.read.schema(T.StructType([month(f) for f in table.schema])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
