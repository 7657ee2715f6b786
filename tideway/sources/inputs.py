"""The nine raw inputs, read with explicit schemas.

Each input is one Parquet table (or folder of Parquet files) under a root
folder: the two transaction sheets, the fee and counterparty sheets, the
company and corporate-group export records, the export page headers, and the
exchange-rate feeds with their positional rate tuples.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTION_SCHEMA = (
    "operator_entity string, transaction_type string, deal_id_dc_id bigint, account_id string, "
    "transaction_id string, tx_date timestamp_ntz, tx_time string, tx_currency string, "
    "tx_value_ccy double, counterparty string, tx_month string, scheme string, landed_at timestamp_ntz"
)

SCHEMAS: dict[str, str] = {
    "deposits": TRANSACTION_SCHEMA,
    "withdrawals": TRANSACTION_SCHEMA,
    "fees": (
        "fee_id string, fee_type string, fee_date timestamp_ntz, fee_detail string, "
        "fee_amount_ccy double, fee_currency string, link_id string, landed_at timestamp_ntz"
    ),
    "counterparties": (
        "cp_id string, cp_name string, cp_vertical string, cp_website string, "
        "cp_business_desc string, group_id string, dc_id string"
    ),
    "companies": (
        "dcId string, "
        "registration struct<createdEpochMs: bigint, incorporatedOn: date, "
        "incorporation: struct<country: string, iso2: string>, legalName: string, status: string>, "
        "classification struct<industry: string, vertical: string>, "
        "regulatory struct<licensed: boolean>, "
        "workforce struct<headcount: bigint, headcountBasis: string>, "
        "financials struct<annualRevenue: string, currency: string, totalAssets: string>, "
        "footprint struct<countriesOfOperation: array<string>, operationCount: bigint>, "
        "relationships struct<parentGroup: struct<role: string, value: string>>, "
        "attributes array<struct<name: string, value: string>>, "
        "export_id bigint"
    ),
    "corporate_groups": (
        "groupId string, "
        "profile struct<description: string, displayName: string, "
        "lifecycle: struct<createdOn: date, status: struct<active: boolean, code: string>>>, "
        "segmentation struct<commercialTier: string, industry: string, pod: string, vertical: string>, "
        "attributes array<struct<name: string, value: string, valueType: string>>, "
        "_links struct<self: string>, "
        "export_id bigint"
    ),
    "json_exports": (
        "export_id bigint, entity string, schemaVersion string, generatedAt timestamp_ntz, "
        "recordCount bigint, naturalKey string, pageNumber bigint, pageSize bigint, totalPages bigint"
    ),
    "rate_feeds": (
        "feed_id bigint, "
        "meta struct<base: string, coverage: struct<fromEpochMs: bigint, tillEpochMs: bigint>, "
        "currencyCount: bigint, direction: string, rowCount: bigint, "
        "tuple: struct<fieldOrder: array<string>>>, "
        "series_keys array<string>"
    ),
    "rate_points": "currency string, feed_id bigint, ordinal bigint, point array<string>",
}

INPUT_NAMES = tuple(SCHEMAS)


def schema_of(name: str) -> T.StructType:
    """The explicit schema of one input as a StructType."""
    return T._parse_datatype_string(SCHEMAS[name])


def expected_columns(name: str) -> list[str]:
    """Top-level column names expected for one input, in documented order."""
    return [f.name for f in schema_of(name).fields]


def input_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


class Inputs:
    """Lazy handles on the raw inputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        self._given: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(schema_of(name)).parquet(input_path(self.root, name))
        return self._frames[name]

    def seed(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (same columns) in place of the stored input ``name``."""
        self._given[name] = df
        self._frames[name] = df.select(*[f.name for f in schema_of(name).fields])

    def with_tables(self, **tables: DataFrame) -> Inputs:
        """The same inputs, with ``tables`` in place of those of their names."""
        other = Inputs(self.spark, self.root)
        for name, df in {**self._given, **tables}.items():
            other.seed(name, df)
        return other

    def raw(self, name: str) -> DataFrame:
        """The input as stored, with its own column order and types (for schema checks)."""
        return self._given[name] if name in self._given else self.spark.read.parquet(input_path(self.root, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
