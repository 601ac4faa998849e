"""Storage reports: table sizes, file counts and compression codecs.

File statistics are aggregated per table before any join, so tables with many files cause no skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, try_divide, when

from lakesmith.functions.sizes import SMALL_FILE_BYTES, TARGET_FILE_BYTES, bytes_to_mib
from lakesmith.functions.times import integer_divide
from lakesmith.plans.catalog.listings import read_named_tables
from lakesmith.sources.parquet import read_table
from lakesmith.tables.metadata import DATA_FILE_CONTENT_TYPE
from lakesmith.tables.version import CODEC_PROPERTY, FORMAT_PROPERTY

# Content code for position delete files, which hold one record per deleted row.
POSITION_DELETE_FILE = 1


def storage_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the live row count, data file count and size of every table with data files."""
    return (
        _tables_with_file_totals(spark, source_dir)
        .filter(col("data_files") > 0)
        .select(
            "table_id",
            "tbl",
            (col("data_records") - col("deleted_records")).alias("rows_cnt"),
            col("data_files").alias("files"),
            col("data_bytes").alias("bytes"),
            bytes_to_mib(col("data_bytes"), 2).alias("size_mb"),
        )
    )


def format_codec_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each table's configured write format and codec, without normalizing the values."""
    return (
        read_table(spark, source_dir, "lake_properties")
        .filter(col("prop_key").isin(FORMAT_PROPERTY, CODEC_PROPERTY))
        .join(read_named_tables(spark, source_dir), "table_id")
        .selectExpr("table_id", "tbl", "prop_key AS key", "prop_value AS value")
    )


def small_file_report(
    spark: SparkSession,
    source_dir: str,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Report whether each table needs compaction because of small files or delete files."""
    return _tables_with_file_totals(spark, source_dir, small_bytes).select(
        "table_id",
        "tbl",
        "data_files",
        "data_bytes",
        "small_files",
        "delete_files",
        "delete_bytes",
        integer_divide(col("data_bytes") + target_bytes - 1, target_bytes).alias(
            "target_files"
        ),
        ((col("delete_files") > 0) | (col("small_files") > 1)).alias(
            "needs_compaction"
        ),
    )


def codec_storage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report total size and bytes per record, grouped by layer and codec."""
    table_codecs = (
        read_table(spark, source_dir, "lake_properties")
        .filter(col("prop_key") == CODEC_PROPERTY)
        .select("table_id", lower("prop_value").alias("codec"))
    )
    total_records = F.sum("data_records")
    total_bytes = F.sum("data_bytes")
    return (
        _tables_with_file_totals(spark, source_dir)
        .join(table_codecs, "table_id", "left")
        .groupBy("layer", "codec")
        .agg(
            count("*").alias("tables_cnt"),
            F.sum("data_files").alias("files"),
            total_records.alias("records"),
            total_bytes.alias("bytes"),
            bytes_to_mib(total_bytes, 1).alias("size_mb"),
            try_divide(total_bytes, total_records).alias("bytes_per_record"),
        )
    )


def _tables_with_file_totals(
    spark: SparkSession, source_dir: str, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return every catalog table with its aggregated file statistics, defaulting to 0."""
    file_size = col("file_size_in_bytes")
    record_count = col("record_count")
    is_data = col("content_code") == DATA_FILE_CONTENT_TYPE

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value))

    aggregations = {
        "data_files": count_if(is_data),
        "data_bytes": sum_if(file_size, is_data),
        "data_records": sum_if(record_count, is_data),
        "small_files": count_if(is_data & (file_size < small_bytes)),
        "delete_files": count_if(~is_data),
        "delete_bytes": sum_if(file_size, ~is_data),
        "deleted_records": sum_if(
            record_count, col("content_code") == POSITION_DELETE_FILE
        ),
    }
    file_totals = (
        read_table(spark, source_dir, "lake_files")
        .groupBy("table_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    tables = read_named_tables(spark, source_dir)
    return tables.join(file_totals, "table_id", "left").fillna(0, list(aggregations))
