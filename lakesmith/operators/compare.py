"""Table comparisons: set difference, multiset (bag) difference, and diff by key.

All comparisons are null-safe and match columns by name. The set and multiset comparisons scan
each side once and pre-aggregate duplicate rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lakesmith.operators import sizing
from lakesmith.operators.combine import union_labelled
from lakesmith.scratch import materialize

# Rows that need more copies than this are split into chunks and expanded across several tasks.
COPIES_PER_CHUNK = 10_000


def count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences on both sides as `left_copies` and `right_copies`."""
    is_left = col("_is_left")
    return (
        union_labelled("_is_left", {True: left, False: right})
        .groupBy(*left.columns)
        .agg(
            count_if(is_left).alias("left_copies"),
            count_if(~is_left).alias("right_copies"),
        )
    )


def symmetric_difference(
    left: DataFrame, right: DataFrame, labels: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the distinct rows found on only one side, with a leading `side` column.

    A changed row appears twice, once per side. Differences in duplicate counts are ignored.
    """
    side = when(col("right_copies") == 0, labels[0]).when(
        col("left_copies") == 0, labels[1]
    )
    return (
        count_row_occurrences(left, right)
        .select(side.alias("side"), *left.columns)
        .filter(col("side").isNotNull())
    )


def bag_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset difference of `left` minus `right`, preserving duplicates.

    Equivalent to `exceptAll`, but avoids building all copies of a row in a single task's memory.
    """
    surplus = col("_surplus")
    start = col("_start")
    chunk_starts = sequence(lit(0), surplus - 1, lit(COPIES_PER_CHUNK))
    chunk_size = least(surplus - start, lit(COPIES_PER_CHUNK)).cast("int")
    surplus_counts = materialize(
        count_row_occurrences(left, right)
        .select(
            *left.columns, (col("left_copies") - col("right_copies")).alias("_surplus")
        )
        .filter(surplus > 0)
    )
    # Partition explicitly: AQE would size partitions by the chunks, which are small until exploded.
    spark = left.sparkSession
    total_rows = surplus_counts.agg(F.sum(surplus)).first()[0] or 0
    num_partitions = sizing.estimate_partition_count(
        spark, total_rows / sizing.rows_per_task(spark)
    )
    return (
        surplus_counts.withColumn("_start", explode(chunk_starts))
        .repartition(num_partitions, "_start", *left.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .select(*left.columns)
    )


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that differ between two tables. Non-null keys must be unique in each.

    `side` is `old` or `new`. `change_kind` is `delete`, `insert`, or `update` when the key is in
    both tables. An update produces one row from each side.
    """
    old_row, new_row = col("_old"), col("_new")
    value_columns = [name for name in old.columns if name not in keys]
    joined = old.select(
        *keys, struct(lit("old").alias("side"), *value_columns).alias("_old")
    ).join(
        new.select(
            *keys, struct(lit("new").alias("side"), *value_columns).alias("_new")
        ),
        list(keys),
        "full",
    )
    is_changed = old_row.isNull() | new_row.isNull()
    for name in value_columns:
        is_changed |= ~old_row[name].eqNullSafe(new_row[name])
    change_kind = (
        when(old_row.isNull(), "insert")
        .when(new_row.isNull(), "delete")
        .otherwise("update")
    )
    return (
        joined.filter(is_changed)
        .select(
            *keys, change_kind.alias("change_kind"), inline(array(old_row, new_row))
        )
        .filter(col("side").isNotNull())
        .select("side", "change_kind", *old.columns)
    )
