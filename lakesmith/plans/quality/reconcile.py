"""Reconcile stored tables with their source."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    xxhash64,
)

from lakesmith.functions.money import to_decimal, decimal_sum, line_revenue
from lakesmith.operators.combine import union_labelled
from lakesmith.operators.compare import count_row_occurrences
from lakesmith.plans.medallion.direct import diff_rankings
from lakesmith.scratch import materialize
from lakesmith.sources.parquet import read_table
from lakesmith.tables.table import Table

logger = logging.getLogger(__name__)

# Price, discount and tax each have two decimal places, so the resulting charge has six.
CHARGE_DECIMAL_PLACES = 6


def reconcile_rankings(
    expected: DataFrame, candidates: Mapping[str, Table]
) -> DataFrame:
    """Count the missing and extra rows in each candidate ranking compared with `expected`.

    A changed row counts as both missing and extra. A candidate passes if `diff_rows` is 0.
    """
    expected = materialize(expected)
    diff_counts = {
        name: diff_rankings(expected, table.read()).agg(
            count_if(col("side") == "source").alias("missing_rows"),
            count_if(col("side") == "candidate").alias("extra_rows"),
            count("*").alias("diff_rows"),
        )
        for name, table in candidates.items()
    }
    return union_labelled("candidate", diff_counts)


def publish_if_reconciled(
    table: Table, candidate: DataFrame, expected: DataFrame, diff_table: Table
) -> bool:
    """Publish the `candidate` ranking if it matches `expected`; return whether it was published.

    Follows write-audit-publish: the candidate is staged without being visible to readers, and the
    staged files are validated. `diff_table` is overwritten with the diff, even when it is empty.
    """
    staged_write = table.draft_overwrite(candidate)
    diff_table.overwrite(diff_rankings(expected, staged_write.read()))
    if not diff_table.read().isEmpty():
        logger.info("%s was held back; see %s", table.name, diff_table.name)
        return False
    staged_write.commit()
    return True


def reconcile_replica(
    source: DataFrame, replica: DataFrame, group_by: Column
) -> DataFrame:
    """Compare two tables as multisets of rows and aggregate the counts by `group_by`.

    Unlike a set comparison, this detects rows that were loaded twice. Rows are shuffled as
    128-bit hashes, regardless of their width.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*source.columns, *map(isnull, source.columns)]
    hashes = [
        xxhash64(lit(salt), *hash_inputs).alias(f"_hash_{salt}") for salt in range(2)
    ]
    source, replica = (df.select(group_by, *hashes) for df in (source, replica))
    count_diff = col("right_copies") - col("left_copies")
    return (
        count_row_occurrences(source, replica)
        .groupBy(source.columns[0])
        .agg(
            F.sum("left_copies").alias("source_rows"),
            F.sum("right_copies").alias("replica_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("extra_rows"),
        )
    )


def order_total_reconcile(
    spark: SparkSession, source_dir: str, tolerance: int = 1
) -> DataFrame:
    """Return orders whose total differs from their summed line charges by more than `tolerance`.

    Detects missing, duplicate and mispriced lines. Orders with a null total or any null line
    charge cannot be reconciled and are excluded.
    """
    charge = line_revenue() * (1 + col("tax"))
    order_charges = (
        read_table(spark, source_dir, "src_lineitem")
        .groupBy("orderkey")
        .agg(
            count("*").alias("lines_cnt"),
            count_if(charge.isNull()).alias("unpriced_lines"),
            decimal_sum(charge, CHARGE_DECIMAL_PLACES).alias("charged"),
        )
    )
    lines_total = coalesce("charged", lit(0))
    difference = to_decimal("totalprice", 2) - lines_total
    return (
        read_table(spark, source_dir, "src_orders")
        .join(order_charges, "orderkey", "left")
        .fillna({"lines_cnt": 0, "unpriced_lines": 0})
        .filter((col("unpriced_lines") == 0) & (F.abs(difference) > tolerance))
        .select(
            "orderkey",
            "totalprice",
            "lines_cnt",
            lines_total.cast("double").alias("lines_total"),
            difference.cast("double").alias("difference"),
        )
    )
