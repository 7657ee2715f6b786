"""Company and group dimensions, attribute widening, counterparty resolution and the entity dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.columns import fail_when, sorted_set

# Provenance tags of the raw sources behind entities and flows.
SRC_GROUPS = "groups.json"
SRC_COMPANIES = "companies.json"
SRC_COUNTERPARTY = "counterparty"

# Company record paths, flattened to snake-case columns.
COMPANY_FIELDS = (
    ("dcId", "dc_id"),
    ("registration.legalName", "legal_name"),
    ("registration.status", "status"),
    ("registration.incorporation.country", "incorporation_country"),
    ("registration.incorporation.iso2", "incorporation_iso2"),
    ("registration.incorporatedOn", "incorporated_on"),
    ("registration.createdEpochMs", "created_epoch_ms"),
    ("classification.vertical", "vertical"),
    ("classification.industry", "industry"),
    ("regulatory.licensed", "licensed"),
    ("workforce.headcount", "headcount"),
    ("workforce.headcountBasis", "headcount_basis"),
    ("financials.currency", "financials_currency"),
    ("financials.annualRevenue", "annual_revenue"),
    ("financials.totalAssets", "total_assets"),
    ("footprint.operationCount", "operation_count"),
    ("footprint.countriesOfOperation", "countries_of_operation"),
    ("relationships.parentGroup.value", "parent_group_id"),
    ("relationships.parentGroup.role", "parent_group_role"),
)

# Corporate-group record paths, flattened to snake-case columns.
GROUP_FIELDS = (
    ("groupId", "group_id"),
    ("profile.displayName", "display_name"),
    ("profile.description", "description"),
    ("profile.lifecycle.createdOn", "created_on"),
    ("profile.lifecycle.status.code", "status_code"),
    ("profile.lifecycle.status.active", "active"),
    ("segmentation.pod", "pod"),
    ("segmentation.vertical", "vertical"),
    ("segmentation.industry", "industry"),
    ("segmentation.commercialTier", "commercial_tier"),
)


def company_flatten(companies: DataFrame) -> DataFrame:
    """One typed row per company; the attribute list kept as JSON text (null when null)."""
    return companies.select(
        *[F.col(path).alias(name) for path, name in COMPANY_FIELDS],
        F.to_json("attributes").alias("attributes_json"),
    )


def group_flatten(groups: DataFrame) -> DataFrame:
    """One typed row per corporate group; ``_links`` is not projected."""
    return groups.select(
        *[F.col(path).alias(name) for path, name in GROUP_FIELDS],
        F.to_json("attributes").alias("attributes_json"),
    )


def json_kind(text: Column) -> Column:
    """JSON type of a JSON text: string, number, boolean, object, array or null."""
    first = F.regexp_extract(text, r"^\s*(\S)", 1)
    return (
        F.when(text.isNull() | (first == ""), F.lit(None))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def attribute_cells(entities: DataFrame, kind: str, id_col: str) -> DataFrame:
    """Attribute lists in long form: one row per (entity_kind, entity_id, attr_column).

    A scalar element gives ``attr_<name>`` (strings unquoted, numbers and booleans as
    their JSON text, JSON null as null); an object gives ``attr_<name>_<key>`` per key
    (nested values as compact JSON); an array gives ``attr_<name>`` holding compact JSON;
    an empty object gives nothing. When one entity yields a column twice the later
    element (and later key) wins.
    """
    elements = entities.select(
        F.col(id_col).alias("entity_id"), F.posexplode("attributes").alias("pos", "attr")
    ).select(
        "entity_id",
        "pos",
        F.col("attr.name").alias("name"),
        F.col("attr.value").alias("value"),
        json_kind(F.col("attr.value")).alias("kind"),
    )
    members = F.from_json(F.col("value"), "map<string,string>")
    scalar_text = (
        F.when(F.col("kind") == "string", F.get_json_object(F.col("value"), "$"))
        .when(F.col("kind") == "array", F.get_json_object(F.col("value"), "$"))
        .when(F.col("kind") == "null", F.lit(None))
        .otherwise(F.trim(F.col("value")))
    )
    cells = F.when(
        F.col("kind") == "object",
        F.transform(
            F.map_entries(members),
            lambda e: F.struct(
                F.concat(F.lit("attr_"), F.col("name"), F.lit("_"), e["key"]).alias("attr_column"),
                e["value"].alias("value"),
            ),
        ),
    ).otherwise(
        F.array(F.struct(F.concat(F.lit("attr_"), F.col("name")).alias("attr_column"), scalar_text.alias("value")))
    )
    exploded = elements.select("entity_id", "pos", F.posexplode(cells).alias("sub", "cell")).select(
        "entity_id", "pos", "sub", F.col("cell.attr_column").alias("attr_column"), F.col("cell.value").alias("value")
    )
    last = exploded.groupBy("entity_id", "attr_column").agg(
        F.max_by(F.col("value"), F.struct("pos", "sub")).alias("value")
    )
    return last.select(F.lit(kind).alias("entity_kind"), "entity_id", "attr_column", "value")


def widen(flat: DataFrame, cells: DataFrame, id_col: str) -> DataFrame:
    """The wide table: flattened rows (attributes_json dropped) plus one column per attr_column.

    Every entity is kept, with nulls where it lacks an attribute. The distinct column
    names (a handful of attribute names) are gathered to name the pivot columns.
    """
    names = sorted(r[0] for r in cells.select("attr_column").distinct().collect())
    base = flat.drop("attributes_json")
    if not names:
        return base
    wide = cells.groupBy("entity_id").pivot("attr_column", names).agg(F.first("value"))
    return base.join(wide.withColumnRenamed("entity_id", id_col), id_col, "left")


def counterparty_resolve(counterparties: DataFrame, companies: DataFrame) -> DataFrame:
    """Group of each counterparty: its own group_id, else its company's parent group, else none.

    Columns: cp_id, cp_name, group_id, is_standalone, node_shape, dc_id, own_group_id.
    A left join to companies (unique on dcId), so no row is added or lost.
    """
    parents = companies.select(
        F.col("dcId").alias("_dc"), F.col("relationships.parentGroup.value").alias("_parent")
    )
    joined = counterparties.join(parents, counterparties["dc_id"] == parents["_dc"], "left")
    group_id = F.coalesce(F.col("group_id"), F.col("_parent"))
    return joined.select(
        "cp_id",
        "cp_name",
        group_id.alias("group_id"),
        group_id.isNull().alias("is_standalone"),
        F.when(group_id.isNull(), F.lit("diamond")).cast("string").alias("node_shape"),
        "dc_id",
        F.col("group_id").alias("own_group_id"),
    )


def entity_dimension(groups: DataFrame, companies: DataFrame, resolved_cps: DataFrame) -> DataFrame:
    """Groups (circles), companies (no shape) and counterparties, with provenance.

    Columns: entity_id, entity_kind, name, group_id, is_standalone, node_shape, source.
    """
    g = groups.select(
        F.col("groupId").alias("entity_id"),
        F.lit("group").alias("entity_kind"),
        F.col("profile.displayName").alias("name"),
        F.col("groupId").alias("group_id"),
        F.lit(False).alias("is_standalone"),
        F.lit("circle").alias("node_shape"),
        F.array(F.lit(SRC_GROUPS)).alias("source"),
    )
    c = companies.select(
        F.col("dcId").alias("entity_id"),
        F.lit("company").alias("entity_kind"),
        F.col("registration.legalName").alias("name"),
        F.col("relationships.parentGroup.value").alias("group_id"),
        F.lit(False).alias("is_standalone"),
        F.lit(None).cast("string").alias("node_shape"),
        F.array(F.lit(SRC_COMPANIES)).alias("source"),
    )
    key_source = (
        F.when(F.col("own_group_id").isNotNull(), F.lit(SRC_GROUPS))
        .when(F.col("dc_id").isNotNull(), F.lit(SRC_COMPANIES))
    )
    p = resolved_cps.select(
        F.col("cp_id").alias("entity_id"),
        F.lit("counterparty").alias("entity_kind"),
        F.col("cp_name").alias("name"),
        "group_id",
        "is_standalone",
        "node_shape",
        sorted_set(F.lit(SRC_COUNTERPARTY), key_source).alias("source"),
    )
    return g.unionByName(c).unionByName(p)


def checked_entity_dimension(
    entities: DataFrame, groups: DataFrame, companies: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """The entity dimension, failing the job when a kind's row count differs from its source's."""
    counts = entities.groupBy("entity_kind").count()
    expected = (
        groups.select(F.lit("group").alias("entity_kind"))
        .unionByName(companies.select(F.lit("company").alias("entity_kind")))
        .unionByName(counterparties.select(F.lit("counterparty").alias("entity_kind")))
        .groupBy("entity_kind")
        .agg(F.count(F.lit(1)).alias("expected"))
    )
    cmp = expected.join(counts, "entity_kind", "full")
    bad = F.coalesce(F.col("count"), F.lit(0)) != F.coalesce(F.col("expected"), F.lit(0))
    guard = fail_when(cmp, bad, F.concat(F.lit("entity rows differ from source rows for kind "), F.col("entity_kind")))
    return entities.join(F.broadcast(guard.select("entity_kind")), "entity_kind", "left_semi")  # three kinds
