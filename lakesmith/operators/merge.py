"""Merge source rows into target rows by key. Results preserve the target's column order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, first, max_by, struct, when

from lakesmith.operators.joins import is_broadcast_join, lookup_join


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's row with the greatest `order_by`, plus `aggregates` over all its rows.

    Uses an aggregation instead of a window, so each task shuffles only one row for a hot key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def find_merge_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return target keys matched by multiple source rows, with `source_rows` and `aggregates`."""
    return (
        source.groupBy(*keys)
        .agg(count("*").alias("source_rows"), *aggregates)
        .filter(col("source_rows") > 1)
        .join(target.select(*keys).distinct(), list(keys), "left_semi")
    )


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `target` with `columns` updated from the matching source row, including null values.

    No rows are inserted or deleted. `find_merge_conflicts` must return no rows; duplicate source
    keys that are absent from the target are harmless, regardless of their count.
    """
    updates = source.groupBy(*keys).agg(first(struct(*columns)).alias("_update"))
    update_row = col("_update")
    updated_columns = {
        name: when(update_row.isNotNull(), update_row[name]).otherwise(col(name))
        for name in columns
    }
    return (
        lookup_join(target, updates, keys, "left")
        .withColumns(updated_columns)
        .select(*target.columns)
    )


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    newer_by: Sequence[str] = (),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source` into `target`, inserting rows with new keys and replacing matched rows.

    Both sides must have the same columns and unique keys; key matching is null-safe. With
    `newer_by`, a target row is replaced only if the source row is greater in those columns, with
    nulls ordered first. Columns in `summed` are summed across both sides, whichever row is kept.
    """
    value_columns = [name for name in target.columns if name not in keys]
    old_row, new_row = col("_old"), col("_new")

    def to_key_value(df: DataFrame, value_alias: str) -> DataFrame:
        return df.select(
            struct(*keys).alias("_key"), struct(*value_columns).alias(value_alias)
        )

    def get_version(row: Column) -> Column:
        return struct(*(row[name] for name in newer_by))

    use_source = new_row.isNotNull()
    if newer_by:
        use_source &= old_row.isNull() | (get_version(new_row) > get_version(old_row))

    def merge_column(name: str) -> Column:
        if name in keys:
            return col("_key")[name]
        if name in summed:
            total = coalesce(
                old_row[name] + new_row[name], old_row[name], new_row[name]
            )
            return total.cast(target.schema[name].dataType)
        return when(use_source, new_row[name]).otherwise(old_row[name])

    joined = _full_outer_join(
        to_key_value(target, "_old"), to_key_value(source, "_new")
    )
    return joined.select(*(merge_column(name).alias(name) for name in target.columns))


def _full_outer_join(target: DataFrame, source: DataFrame) -> DataFrame:
    """Full outer join `target` and `source` on `_key`.

    Spark's full outer join always shuffles both sides, so when `source` is small enough the result
    is built from broadcast joins instead.
    """
    left_joined = target.join(source, "_key", "left")
    if not is_broadcast_join(left_joined):
        return target.join(source, "_key", "full")
    matched_keys = target.select("_key").join(source, "_key", "left_semi")
    return left_joined.unionByName(
        source.join(matched_keys, "_key", "left_anti"), allowMissingColumns=True
    )
