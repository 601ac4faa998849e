"""Export a lake's table metadata as catalog listings, for use by any catalog report."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, explode_outer, lit, posexplode

from lakesmith.concurrency import run_concurrently
from lakesmith.operators.joins import lookup_join
from lakesmith.operators.ordered import with_running_totals_and_leads
from lakesmith.plans.catalog.listings import CURRENT_REF
from lakesmith.plans.catalog.storage import storage_metrics
from lakesmith.plans.medallion.gold import gold_shipping_priority
from lakesmith.scratch import materialize, new_scratch_path
from lakesmith.tables import census
from lakesmith.tables.lake import Lake
from lakesmith.tables.metadata import DATA_FILE_CONTENT_TYPE

# Exported snapshot IDs must be unique across tables, so each is prefixed with its table ID:
# snapshot 3 of table 12 is exported as 12000000003.
IDS_PER_TABLE = 10**9


def build_listings(lake: Lake) -> dict[str, DataFrame]:
    """Build the six `lake_*` listings for a lake. Table IDs are assigned in name order."""
    log_entries = census.read_log_entries(lake)
    table_names = log_entries.filter("is_latest").select(*census.TABLE_KEY_COLUMNS)
    table_ids = materialize(
        with_running_totals_and_leads(
            table_names, census.TABLE_KEY_COLUMNS, totals={"table_id": lit(1)}
        )
    )
    log_entries, files = run_concurrently(
        lake.spark,
        partial(
            materialize, lookup_join(log_entries, table_ids, census.TABLE_KEY_COLUMNS)
        ),
        partial(
            materialize,
            lookup_join(
                census.list_data_files(lake), table_ids, census.TABLE_KEY_COLUMNS
            ),
        ),
    )

    latest_entries = log_entries.filter("is_latest")
    creation_times = log_entries.groupBy("table_id").agg(
        F.min("committed_at").alias("created_at")
    )
    active_folders = latest_entries.select(
        "table_id", explode("folders").alias("folder")
    )
    return {
        "lake_tables": latest_entries.join(creation_times, "table_id").select(
            "table_id", *census.TABLE_KEY_COLUMNS, "schema_no", "created_at"
        ),
        "lake_columns": _build_columns_listing(log_entries),
        "lake_snapshots": _build_snapshots_listing(log_entries, files),
        "lake_refs": latest_entries.select(
            "table_id",
            lit(CURRENT_REF).alias("ref_name"),
            lit("BRANCH").alias("ref_type"),
            _to_global_id("snapshot_id"),
        ),
        "lake_properties": latest_entries.select(
            "table_id", explode("properties").alias("prop_key", "prop_value")
        ),
        "lake_files": lookup_join(
            files, active_folders, ["table_id", "folder"], "left_semi"
        ).select(
            "file_path",
            "table_id",
            lit(DATA_FILE_CONTENT_TYPE).alias("content_code"),
            "record_count",
            "file_size_in_bytes",
        ),
    }


def export_listings(lake: Lake, output_dir: str, *names: str) -> None:
    """Write the named listings (all by default) to a new directory that the reports can read."""
    write_tasks = [
        partial(df.write.parquet, f"{output_dir}/{name}.parquet")
        for name, df in build_listings(lake).items()
        if name in names or not names
    ]
    run_concurrently(lake.spark, *write_tasks)


def layer_catalog_metrics(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the medallion layers, export listings, and report each table's row count and size."""
    lake = lake or Lake.scratch(spark)
    gold_shipping_priority(spark, source_dir, lake)
    listings_dir = new_scratch_path(spark, "listings")
    export_listings(lake, listings_dir, "lake_tables", "lake_files")
    return storage_metrics(spark, listings_dir)


def _to_global_id(id_column: str) -> Column:
    return (col("table_id") * IDS_PER_TABLE + col(id_column)).alias(id_column)


def _build_columns_listing(log_entries: DataFrame) -> DataFrame:
    schemas = log_entries.filter(col("entry_no") == col("schema_no"))
    columns = schemas.select("table_id", "schema_no", posexplode("columns"))
    return columns.select(
        "table_id",
        "schema_no",
        "col.field_no",
        (col("pos") + 1).alias("column_pos"),
        col("col.name").alias("column_name"),
        "col.data_type",
    )


def _build_snapshots_listing(log_entries: DataFrame, files: DataFrame) -> DataFrame:
    detail_columns = ["operation", "committed_at", "schema_no"]
    folder_row_counts = files.groupBy("table_id", "folder").agg(
        F.sum("record_count").alias("records")
    )
    commit_folders = log_entries.filter(col("event") == "commit").select(
        _to_global_id("snapshot_id"),
        "table_id",
        _to_global_id("parent_id"),
        *detail_columns,
        explode_outer("folders").alias("folder"),
    )
    return (
        lookup_join(commit_folders, folder_row_counts, ["table_id", "folder"], "left")
        .groupBy("snapshot_id", "table_id", "parent_id", *detail_columns)
        .agg(coalesce(F.sum("records"), lit(0)).alias("total_records"))
    )
