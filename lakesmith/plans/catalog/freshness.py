"""Freshness reports: current snapshots, and tables that are stale relative to their inputs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, when

from lakesmith.plans.catalog.listings import (
    SNAPSHOT_KEY,
    read_current_refs,
    read_named_tables,
)
from lakesmith.sources.parquet import read_table

# Direct upstream dependencies of each derived table within a namespace.
TABLE_DEPENDENCIES = {
    "silver.building_orders": ("bronze.customer", "bronze.orders"),
    "silver.order_lines": ("silver.building_orders", "bronze.lineitem"),
    "gold.q3_shipping_priority": ("silver.order_lines",),
}


def current_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each table's current snapshot (to pin before a risky change) and commit counts."""
    snapshots = read_table(spark, source_dir, "lake_snapshots")
    counts = {
        "snapshots": F.count("*"),
        "appends": count_if(col("operation") == "append"),
        "overwrites": count_if(col("operation") == "overwrite"),
        "deletes": count_if(col("operation") == "delete"),
    }
    commit_stats = snapshots.groupBy("table_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max("committed_at").alias("last_commit_at"),
    )
    head_snapshots = read_current_refs(spark, source_dir).join(
        snapshots, SNAPSHOT_KEY, "left"
    )
    return (
        read_named_tables(spark, source_dir)
        .join(head_snapshots, "table_id", "left")
        .join(commit_stats, "table_id", "left")
        .select(
            "table_id",
            "tbl",
            "snapshot_id",
            "operation",
            "committed_at",
            *counts,
            "last_commit_at",
        )
        .fillna(0, list(counts))
    )


def stale_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each Silver and Gold table is older than any direct or transitive input."""
    snapshots = read_table(spark, source_dir, "lake_snapshots")
    head_snapshots = read_current_refs(spark, source_dir).join(snapshots, SNAPSHOT_KEY)
    qualified_name = concat_ws(".", "layer", "table_name")
    upstream_tables = {
        table: sorted(_get_upstream_tables(table)) for table in TABLE_DEPENDENCIES
    }
    pipeline_tables = sorted(set(upstream_tables).union(*upstream_tables.values()))

    # After filtering to the pipeline tables, each window partition has at most six rows.
    namespace_window = Window.partitionBy("schema_name")
    built_at = col("committed_at")
    newest_input_at = coalesce(
        *(
            when(
                qualified_name == table,
                F.max(when(qualified_name.isin(sources), built_at)).over(
                    namespace_window
                ),
            )
            for table, sources in upstream_tables.items()
        )
    )
    is_stale = col("newest_input_at").isNotNull() & (
        built_at.isNull() | (built_at < col("newest_input_at"))
    )
    return (
        read_table(spark, source_dir, "lake_tables")
        .filter(qualified_name.isin(pipeline_tables))
        .join(head_snapshots.select("table_id", "committed_at"), "table_id", "left")
        .withColumn("newest_input_at", newest_input_at)
        .filter(qualified_name.isin(*TABLE_DEPENDENCIES))
        .select(
            "table_id",
            "schema_name",
            "table_name",
            built_at.alias("built_at"),
            "newest_input_at",
            is_stale.alias("is_stale"),
        )
    )


def _get_upstream_tables(table: str) -> set[str]:
    direct_dependencies = TABLE_DEPENDENCIES.get(table, ())
    return set(direct_dependencies).union(
        *map(_get_upstream_tables, direct_dependencies)
    )
