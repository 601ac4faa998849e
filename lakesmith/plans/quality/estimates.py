"""Approximate statistics for large tables, using sketches or sampling to avoid a full shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from lakesmith.functions.money import line_revenue
from lakesmith.operators.combine import union_labelled
from lakesmith.operators.summaries import find_frequent_values, profile_columns
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS
from lakesmith.sources.parquet import read_table

SOURCE_TABLES = ("src_customer", "src_orders", "src_lineitem")

# Non-unique join keys used by the layer builds and merges.
JOIN_COLUMNS = (
    ("src_lineitem", "orderkey"),
    ("src_orders", "custkey"),
    ("order_changes", "orderkey"),
)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the null count and approximate distinct count of every source column."""
    tables = {name: read_table(spark, source_dir, name) for name in SOURCE_TABLES}
    profiles = {name: profile_columns(df) for name, df in tables.items()}
    return union_labelled("tbl", profiles)


def approx_hot_join_keys(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the hot keys that account for at least `share` of the rows in each join column."""
    hot_keys = {
        f"{table}.{column}": find_frequent_values(
            read_table(spark, source_dir, table), column, share
        )
        for table, column in JOIN_COLUMNS
    }
    return union_labelled("key_column", hot_keys).withColumnsRenamed(
        {"value": "key_value", "value_rows": "approx_rows"}
    )


def sampled_control_totals(
    spark: SparkSession,
    source_dir: str,
    one_in: int = 10,
    cutoff: date = DEFAULT_RANKING_PARAMS.cutoff,
    seed: int = 1,
) -> DataFrame:
    """Estimate the row count and revenue of `all` lines and `unshipped` lines from a sample.

    Uses Bernoulli sampling with probability 1 / `one_in`, and Horvitz-Thompson estimators for the
    totals and standard error.
    """
    sample = (
        read_table(spark, source_dir, "src_lineitem")
        .select("shipdate", coalesce(line_revenue(), lit(0.0)).alias("amount"))
        .sample(1 / one_in, seed)
    )

    def estimate_totals(scope: str, in_scope: Column) -> Column:
        amount = when(in_scope, col("amount"))
        sum_of_squares = coalesce(F.sum(amount * amount), lit(0.0))
        return struct(
            lit(scope).alias("scope"),
            count(amount).alias("sample_rows"),
            (count(amount) * one_in).alias("est_rows"),
            (coalesce(F.sum(amount), lit(0.0)) * one_in).alias("est_revenue"),
            sqrt(sum_of_squares * (one_in * (one_in - 1))).alias("revenue_stderr"),
        )

    is_unshipped = col("shipdate") > cutoff
    estimates = array(
        estimate_totals("all", lit(True)), estimate_totals("unshipped", is_unshipped)
    )
    return sample.agg(estimates.alias("scopes")).select(inline("scopes"))
