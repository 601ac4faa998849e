"""Interval overlap counting and event sessionization without self-joins."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lag,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from lakesmith.functions.times import floor_timestamp, to_microseconds
from lakesmith.operators.ordered import with_running_totals_and_leads

# Event order at equal timestamps: intervals end, intervals start, then active ones are counted.
_END, _START, _AFTER_STARTS = 0, 1, 2


def count_overlaps(
    intervals: DataFrame, start: str, end: str, condition: Column
) -> DataFrame:
    """Return the intervals matching `condition`, with counts of the other intervals they overlap.

    For each interval, `overlapping` counts those that start before it ends and end after it starts.
    `running_at_start` counts the subset that start at or before its start. Rows of `intervals` must
    be distinct, and each must end after it starts.

    Uses a sweep line: an interval overlaps all others that started before its end and had not ended
    by its start. Two running counts are therefore enough, even if all intervals overlap each other.
    """
    selected_interval = when(condition, struct(*intervals.columns))
    null_interval = when(lit(False), selected_interval)

    def build_event(time_column: str, kind: int, interval: Column) -> Column:
        return struct(
            col(time_column).alias("at"),
            lit(kind).alias("kind"),
            interval.alias("span"),
        )

    kind = col("kind")
    interval_events = array(
        build_event(start, _START, null_interval),
        build_event(start, _AFTER_STARTS, selected_interval),
        build_event(end, _END, selected_interval),
    )
    # The hash is a tiebreaker that lets range partitioning split the events of a skewed timestamp.
    events = intervals.select(
        inline(interval_events), xxhash64(*intervals.columns).alias("tie")
    ).filter((kind != _AFTER_STARTS) | col("span").isNotNull())
    running_counts = with_running_totals_and_leads(
        events,
        ["at", "kind", "tie"],
        totals={
            "starts": (kind == _START).cast("int"),
            "ends": (kind == _END).cast("int"),
        },
    )

    def count_at(event_kind: int, count_column: str) -> Column:
        return F.max(when(kind == event_kind, col(count_column)))

    ended_or_self_count = count_at(_AFTER_STARTS, "ends") + 1
    return (
        running_counts.filter(col("span").isNotNull())
        .groupBy("span")
        .agg(
            (count_at(_END, "starts") - ended_or_self_count).alias("overlapping"),
            (count_at(_AFTER_STARTS, "starts") - ended_or_self_count).alias(
                "running_at_start"
            ),
        )
        .select("span.*", "overlapping", "running_at_start")
    )


def summarize_sessions(
    events: DataFrame,
    key: str,
    time_column: str,
    gap: timedelta,
    *,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session with `key`, `session_start`, and the given `sums` and `maxima`.

    A session ends when the key's next event is more than `gap` later. Events in a time bucket of
    that length always share a session, so they are pre-aggregated. The window then sorts one row
    per bucket, regardless of how many events the key has.
    """

    def build_aggregates(sum_columns: Mapping, max_columns: Mapping) -> list[Column]:
        return [
            *(F.sum(amount).alias(name) for name, amount in sum_columns.items()),
            *(F.max(value).alias(name) for name, value in max_columns.items()),
        ]

    buckets = events.groupBy(key, floor_timestamp(time_column, gap).alias("_slot")).agg(
        F.min(time_column).alias("_first"),
        F.max(time_column).alias("_last"),
        *build_aggregates(sums, maxima),
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    idle_micros = unix_micros("_first") - unix_micros(lag("_last").over(key_window))
    return (
        buckets.withColumn("_is_break", idle_micros > to_microseconds(gap))
        .withColumn("_session", count_if("_is_break").over(key_window))
        .groupBy(key, "_session")
        .agg(
            F.min("_first").alias("session_start"),
            *build_aggregates(
                {name: name for name in sums}, {name: name for name in maxima}
            ),
        )
        .drop("_session")
    )
