"""Summary statistics for large columns in bounded memory: medians, profiles and frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakesmith.operators.joins import lookup_join
from lakesmith.operators.ordered import with_running_totals_and_leads

# 2**15 HyperLogLog buckets take 32 KiB per column and give a standard error of 0.6%.
SKETCH_LOG_BUCKETS = 15
# Roughly the square root of the number of scan tasks for a very large table.
SKETCH_GROUPS = 512


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return the count (`values`), `least`, `median` and `greatest` of `column` per group.

    Nulls are ignored and all-null groups are omitted. For an even count, the median is the mean of
    the two middle values. Spark's built-in `median` holds a group's distinct values in one task;
    this builds a histogram and ranks it in blocks instead.
    """
    histogram = (
        df.filter(col(column).isNotNull())
        .groupBy(struct(*group_by).alias("_group"), column)
        .agg(count("*").alias("_copies"))
    )
    cumulative_counts = with_running_totals_and_leads(
        histogram, [column], ["_group"], totals={"_up_to": col("_copies")}
    )
    group_stats = cumulative_counts.groupBy("_group").agg(
        F.sum("_copies").alias("values"),
        F.min(column).alias("least"),
        F.max(column).alias("greatest"),
    )
    is_middle_value = col("values").between(
        2 * (col("_up_to") - col("_copies")), 2 * col("_up_to")
    )
    return (
        lookup_join(cumulative_counts, group_stats, "_group")
        .filter(is_middle_value)
        .groupBy("_group", "values", "least", "greatest")
        .agg(avg(column).alias("median"))
        .select("_group.*", "values", "least", "median", "greatest")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one scan: exact `rows_cnt` and `null_cnt`, plus `approx_distinct`.

    Per-task sketches are merged in two stages, so that no single task receives all of them.
    """
    partial_aggregates, final_aggregates = [], []
    for index, name in enumerate(df.columns):
        column = col(name)
        partial_stats = col("parts")[index]
        # Hash first so that the sketch accepts any data type and counts empty strings.
        hashed = when(column.isNotNull(), xxhash64(column))
        sketch = hll_sketch_agg(hashed, SKETCH_LOG_BUCKETS)
        partial_aggregates.append(
            struct(count_if(column.isNull()).alias("nulls"), sketch.alias("sketch"))
        )
        final_aggregates.append(
            struct(
                lit(name).alias("column_name"),
                zeroifnull(F.sum("rows_cnt")).alias("rows_cnt"),
                zeroifnull(F.sum(partial_stats["nulls"])).alias("null_cnt"),
                hll_sketch_estimate(hll_union_agg(partial_stats["sketch"])).alias(
                    "approx_distinct"
                ),
            )
        )
    return (
        df.withColumn("_group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("rows_cnt"), array(*partial_aggregates).alias("parts"))
        .agg(array(*final_aggregates).alias("profiles"))
        .select(inline("profiles"))
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find the values that occur in at least a `min_support` fraction of the non-null rows.

    Returns `value`, `value_rows` and `total_rows`. The full column is never shuffled: one scan
    finds candidates with a fixed number of counters per task, and a second counts them exactly.
    """
    values = df.select(col(column).alias("value")).filter(col("value").isNotNull())
    sketch = values.freqItems(["value"], support=min_support / 2)
    # The sketch has 2 / min_support counters, which bounds the number of candidates to broadcast.
    candidates = broadcast(sketch.select(explode(sketch.columns[0]).alias("candidate")))
    return (
        values.join(candidates, col("value") == col("candidate"), "left")
        .groupBy(col("candidate").alias("value"))
        .agg(count("*").alias("value_rows"))
        .withColumn("total_rows", F.sum("value_rows").over(Window.partitionBy()))
        .filter(
            col("value").isNotNull()
            & (col("value_rows") / col("total_rows") >= min_support)
        )
    )
