"""Skew-resistant joins between fact tables and lookup tables.

Each join is a single lazy plan: building it does not read, collect or write any data.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from lakesmith.operators.sizing import rows_per_task

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4

_SALT_COLUMN = "_salt"


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `facts` to a `lookup` with few rows per key, like `facts.join`.

    Skew is harmless if Spark can broadcast either side. Otherwise, rows are counted per join key,
    and each key too large for one task is salted in proportion to its row count. Only those keys'
    fact rows are spread across salts, and only their lookup rows are replicated for each salt.

    Adaptive query execution (AQE) alone is not enough: it does not split a skewed partition when
    either side was just aggregated by the join key, or when the result is about to be.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    unsalted_join = facts.join(lookup, keys, how)
    if is_broadcast_join(unsalted_join):
        return unsalted_join
    if how != "inner":
        # Of these join types, only inner can broadcast the left side. For the others, a small fact
        # table can pre-filter the lookup with a semi join, so unmatched rows are never shuffled.
        filtered_lookup = lookup.join(facts.select(*keys), keys, "left_semi")
        if is_broadcast_join(filtered_lookup):
            return facts.join(filtered_lookup, keys, how)
    return _salted_join(facts, lookup, keys, how)


def aggregate_and_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    *aggregates: Column,
    by: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate `facts` by `key` and `by`, then inner join the result to `lookup`.

    `key` must be unique in `lookup`. Aggregating first means that even a hot key shuffles only one
    row per task, and the join reuses that partitioning.
    """
    return lookup.join(facts.groupBy(key, *by).agg(*aggregates), key)


def is_broadcast_join(joined: DataFrame) -> bool:
    """Return whether Spark plans the outermost join of `joined` as a broadcast join."""
    [[plan]] = joined.sparkSession.sql(
        "EXPLAIN SELECT * FROM {joined}", joined=joined
    ).collect()
    outermost_join = re.search(r"\w+Join\b", plan)
    return outermost_join is None or outermost_join[0].startswith("Broadcast")


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash (`_hot_key`) and salt count (`_salts`) of each key too large for one task.

    There are always fewer hot keys than tasks needed to process `facts`, whatever its size.
    """
    spark = facts.sparkSession
    tasks_needed = col("count") / rows_per_task(spark)
    num_partitions = least(
        ceil(tasks_needed), lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    return (
        facts.groupBy(_hash_join_key(facts, keys).alias("_hot_key"))
        .count()
        .filter(tasks_needed > 1)
        .select(
            "_hot_key", (_SALTS_PER_TASK * num_partitions).cast("int").alias("_salts")
        )
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    hot_keys = broadcast(find_hot_keys(facts, keys))
    is_hot_key = _hash_join_key(facts, keys) == col("_hot_key")
    unskewed_facts = facts.join(hot_keys, is_hot_key, "left").filter(isnull("_salts"))
    salted_facts = unskewed_facts.withColumn(_SALT_COLUMN, lit(0)).union(
        _assign_salts(facts.join(hot_keys, is_hot_key))
    )
    exploded_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    replicated_lookup = lookup.join(hot_keys, is_hot_key, "left").withColumn(
        _SALT_COLUMN, exploded_salts
    )
    return salted_facts.join(replicated_lookup, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN, *hot_keys.columns
    )


def _assign_salts(skewed_facts: DataFrame) -> DataFrame:
    """Assign salts by row position, so that duplicate rows are also spread out.

    A retried task must send each row to the same partition, but may read its input in a different
    order. Each partition is therefore sorted by a hash of the row values first.
    """
    hashable_columns = [
        name
        for name, dtype in skewed_facts.dtypes
        if not re.search("map<|variant", dtype)
    ]
    sorted_facts = skewed_facts.sortWithinPartitions(
        xxhash64(*hashable_columns, *map(isnull, hashable_columns))
    )
    position = monotonically_increasing_id()
    return sorted_facts.withColumn(_SALT_COLUMN, pmod(F.hash(position), col("_salts")))


def _hash_join_key(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join key, including null keys, consistently on both sides of the join."""
    return xxhash64(*(col(key).try_cast(facts.schema[key].dataType) for key in keys))
