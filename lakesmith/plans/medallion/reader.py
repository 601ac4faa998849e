"""Read Bronze from its storage location alone, without sharing state with the writer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode_outer,
    transform,
    zeroifnull,
)

from lakesmith.functions.sizes import bytes_to_mib
from lakesmith.plans.medallion.bronze import load_bronze, read_bronze
from lakesmith.plans.medallion.direct import shipping_priority
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS, Question
from lakesmith.tables import census
from lakesmith.tables.lake import Lake


def inspect_layer(spark: SparkSession, layer: str, location: str) -> DataFrame:
    """List the tables at a layer's location with their schemas and row, snapshot and file stats."""
    lake = Lake(spark, {layer: location})
    typed_columns = transform(
        "columns", lambda field: concat_ws(":", field["name"], field["data_type"])
    )
    active_folders = census.read_current_versions(lake).withColumns(
        {
            "column_list": array_join(typed_columns, ","),
            "folder": explode_outer("folders"),
        }
    )
    return (
        active_folders.join(
            census.list_data_folders(lake),
            [*census.TABLE_KEY_COLUMNS, "folder"],
            "left",
        )
        .groupBy(
            *census.TABLE_KEY_COLUMNS,
            "column_list",
            "snapshot_count",
            "operation",
            "committed_at"
        )
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_cnt", "files", "bytes")
            )
        )
        .select(
            "schema_name",
            col("table_name").alias("tbl"),
            "column_list",
            "rows_cnt",
            col("snapshot_count").alias("snapshots"),
            "operation",
            "committed_at",
            col("files").alias("data_files"),
            bytes_to_mib(col("bytes"), 1).alias("size_mb"),
        )
    )


def bronze_inspect(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load Bronze, then inspect its tables using only the storage location."""
    lake = lake or Lake.scratch(spark)
    load_bronze(lake, source_dir)
    return inspect_layer(spark, "bronze", lake.locations["bronze"])


def shipping_priority_from_bronze(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Load Bronze, then rank the unshipped orders from its location, without Silver or Gold."""
    lake = lake or Lake.scratch(spark)
    load_bronze(lake, source_dir)
    reader_lake = Lake(spark, {"bronze": lake.locations["bronze"]}, lake.namespace)
    return shipping_priority(read_bronze(reader_lake), question)
