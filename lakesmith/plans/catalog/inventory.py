"""Catalog inventory reports: table listings, current schemas and schema change history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from lakesmith.operators.joins import lookup_join
from lakesmith.operators.ordered import with_running_totals_and_leads
from lakesmith.plans.catalog.listings import read_named_tables
from lakesmith.scratch import materialize
from lakesmith.sources.parquet import read_table

_SCHEMA_VERSION_KEY = ["table_id", "schema_no"]


def catalog_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every layer, namespace and table, with a table count at each level."""
    kind = (
        when(grouping("schema_name") == 1, "layer")
        .when(grouping("table_name") == 1, "namespace")
        .otherwise("table")
    )
    hierarchy_cols = ["layer", "schema_name", "table_name"]
    return (
        read_table(spark, source_dir, "lake_tables")
        .groupingSets(
            [hierarchy_cols[:1], hierarchy_cols[:2], hierarchy_cols], *hierarchy_cols
        )
        .agg(kind.alias("kind"), count("*").alias("tables_cnt"))
        .select("kind", *hierarchy_cols, "tables_cnt")
    )


def describe_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the columns of each table's current schema, which may not be its latest version."""
    current_schemas = read_named_tables(spark, source_dir).select(
        *_SCHEMA_VERSION_KEY, "tbl"
    )
    columns_df = read_table(spark, source_dir, "lake_columns")
    return lookup_join(columns_df, current_schemas, _SCHEMA_VERSION_KEY).select(
        "table_id", "tbl", "field_no", "column_pos", "column_name", "data_type"
    )


def schema_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive every `add`, `drop`, `rename` and `retype` between consecutive schema versions.

    Columns are matched by field number, so swapping two names produces two renames, and a new
    field that reuses an existing name is an add.
    """
    columns_df = read_table(spark, source_dir, "lake_columns").drop("column_pos")
    versions = materialize(
        with_running_totals_and_leads(
            columns_df.select(*_SCHEMA_VERSION_KEY).distinct(),
            ["schema_no"],
            ["table_id"],
            totals={"ordinal": lit(1)},
            following={"next_no": col("schema_no")},
        )
    )

    def build_diff_side(schema_no: Column, is_old: bool) -> Column:
        return struct(schema_no.alias("changed_in"), lit(is_old).alias("is_old"))

    def get_side_value(is_old: bool, attribute: str) -> Column:
        return F.max(when(col("is_old") == is_old, col(attribute)))

    # Each column is on the new side of its own version's diff and the old side of the next diff.
    diff_sides = array(
        build_diff_side(when(col("ordinal") > 1, col("schema_no")), False),
        build_diff_side(col("next_no"), True),
    )
    field_diffs = (
        lookup_join(columns_df, versions, _SCHEMA_VERSION_KEY)
        .select("table_id", "field_no", "column_name", "data_type", inline(diff_sides))
        .filter(col("changed_in").isNotNull())
        .groupBy("table_id", col("changed_in").alias("schema_no"), "field_no")
        .agg(
            get_side_value(True, "column_name").alias("old_name"),
            get_side_value(False, "column_name").alias("new_name"),
            get_side_value(True, "data_type").alias("old_type"),
            get_side_value(False, "data_type").alias("new_type"),
        )
    )
    change_kinds = array(
        when(col("old_name").isNull(), "add"),
        when(col("new_name").isNull(), "drop"),
        when(col("old_name") != col("new_name"), "rename"),
        when(col("old_type") != col("new_type"), "retype"),
    )
    return field_diffs.select(
        *_SCHEMA_VERSION_KEY,
        "field_no",
        explode(change_kinds).alias("change_kind"),
        "old_name",
        "new_name",
        "old_type",
        "new_type",
    ).filter(col("change_kind").isNotNull())
