"""Staging and skew utilities that limit executor memory and disk usage in long-running jobs."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lakesmith.operators.sizing import rows_per_task, get_conf_bytes
from lakesmith.scratch import materialize

ARROW_BATCH_BYTES = 4 << 20

_LARGE_SHUFFLE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # These steps group by hashes, and a task sees far more keys than the default capacity of 65,536.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
}


def write_to_scratch(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Write `df` to shared scratch storage and read it back.

    `max_rows` is an optional upper bound on the row count, used to limit the number of output files.
    """
    spark = df.sparkSession
    if max_rows is not None:
        df = df.coalesce(max(1, math.ceil(max_rows / rows_per_task(spark))))
    task_bytes = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        # Let AQE use a shuffled hash join when one side's partitions fit, which avoids sorting.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": task_bytes,
    }
    with _override_conf(spark, settings):
        return materialize(df)


def write_to_scratch_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Call `write_to_scratch` with shuffle file cleanup enabled, for steps with large shuffles.

    The step must not contain a join where one side can be empty while the other is still reading a
    shuffle. AQE would finish early and leave that read running; it would fail to fetch the deleted
    files, and Spark would mark their executor's other shuffle files as lost.
    """
    with _override_conf(df.sparkSession, _LARGE_SHUFFLE_CONF):
        return write_to_scratch(df)


def raised_sort_fallback_threshold(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily raise the object hash aggregate's sort fallback from 128 to 65,536 groups."""
    return _override_conf(
        spark, {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536"}
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: list[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `lookup` on `key`, salting hot keys with a hash of the `spread_by` columns.

    `counts` optionally supplies a precomputed `count` of fact rows for each potentially hot key.
    Only keys that exceed a task's row budget are broadcast, so there are fewer than join tasks.
    """
    counts = facts.groupBy(key).count() if counts is None else counts
    task_rows = rows_per_task(facts.sparkSession)
    hot_keys = counts.filter(col("count") > task_rows).select(
        key, ceil(col("count") / task_rows).alias("salts")
    )
    num_salts = coalesce("salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted_facts = with_salt(facts, pmod(xxhash64(*spread_by), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(replicated_lookup, [key, "salt"], how).drop("salt")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, as a worker needs many times a text batch in memory."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if get_conf_bytes(spark, key) > ARROW_BATCH_BYTES:
        spark.conf.set(key, ARROW_BATCH_BYTES)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings`, then restore only changed keys so concurrent threads leak no overrides."""
    original_conf = {
        key: old for key, new in settings.items() if (old := spark.conf.get(key)) != new
    }
    try:
        for key in original_conf:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
