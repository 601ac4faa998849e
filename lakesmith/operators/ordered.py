"""Rankings, running totals and lead values over groups of any size.

Unlike a standard window, these operators do not sort an entire group in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lakesmith.scratch import materialize

_BLOCK_COLUMN = "_block"
_POSITION_COLUMN = "_position"


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_no`.

    Spark applies the per-group limit in each task before the shuffle, but only when `n` is within
    `windowGroupLimitThreshold`. Above that, rows are ranked block by block instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        group_window = Window.partitionBy(*group_by).orderBy(*order_by)
        ranked = df.withColumn("rank_no", row_number().over(group_window))
    else:
        ranked = with_running_totals_and_leads(
            df, order_by, group_by, totals={"rank_no": lit(1)}
        )
    rank_no = col("rank_no")
    return ranked.filter(rank_no <= n).withColumn("rank_no", rank_no.cast("int"))


def with_running_totals_and_leads(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    *,
    totals: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running total and lead columns, computed within each group.

    `totals` maps each new column to an expression summed up to and including the current row,
    ignoring nulls. `following` maps each new column to an expression taken from the group's next
    row. Ties on `order_by` are broken arbitrarily.

    Rows are range-partitioned into evenly sized blocks, regardless of group size. Each block is
    processed independently, then adjusted with the carryover from the other blocks.
    """
    totals, following = totals or {}, following or {}
    sort_key = [*group_by, *order_by]
    # Range bounds are sampled and can vary, so materialize the blocks before reading them twice.
    blocks = materialize(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {
                _BLOCK_COLUMN: spark_partition_id(),
                _POSITION_COLUMN: monotonically_increasing_id(),
            }
        )
    )
    segment_key = [*group_by, _BLOCK_COLUMN]
    segment_window = Window.partitionBy(*segment_key).orderBy(_POSITION_COLUMN)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carryover = col("_carried")

    new_columns = {}
    for name, amount in totals.items():
        local_total = F.sum(amount).over(running_window)
        new_columns[name] = coalesce(
            local_total + carryover[name], local_total, carryover[name]
        )
    for name, value in following.items():
        is_last = lead(_POSITION_COLUMN).over(segment_window).isNull()
        new_columns[name] = when(is_last, carryover[name]).otherwise(
            lead(value).over(segment_window)
        )

    # A block boundary splits at most one group, so this averages under two rows per partition.
    block_carryover = broadcast(
        _compute_block_carryover(blocks, group_by, totals, following)
    )
    return (
        blocks.join(block_carryover, struct(*segment_key) == col("_piece"), "left")
        .withColumns(new_columns)
        .drop(_BLOCK_COLUMN, _POSITION_COLUMN, "_piece", "_carried")
    )


def _compute_block_carryover(
    blocks: DataFrame,
    group_by: Sequence[str],
    totals: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    """Return the preceding totals and lead values for each segment of a group spanning blocks."""
    segments = blocks.groupBy(*group_by, _BLOCK_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in totals.items()),
        *(
            min_by(value, _POSITION_COLUMN).alias(name)
            for name, value in following.items()
        ),
    )
    group_window = Window.partitionBy(*group_by)
    ordered_window = group_window.orderBy(_BLOCK_COLUMN)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(lead(name).over(ordered_window).alias(name) for name in following),
    )
    return (
        segments.select(
            struct(*group_by, _BLOCK_COLUMN).alias("_piece"),
            carryover.alias("_carried"),
            count("*").over(group_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
        .drop("_pieces")
    )
