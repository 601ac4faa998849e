"""Task and partition sizing based on the session config. Nothing here triggers a Spark job."""

import math
import re

from pyspark.sql import SparkSession

# Approximate size of a shuffled row.
_SHUFFLED_ROW_BYTES = 64


def rows_per_task(spark: SparkSession) -> int:
    """Estimate how many rows fit in a shuffle partition of the advisory size."""
    partition_bytes = get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return max(1, partition_bytes // _SHUFFLED_ROW_BYTES)


def estimate_partition_count(spark: SparkSession, tasks_needed: float) -> int:
    """Round `tasks_needed` up to a partition count between 1 and `spark.sql.shuffle.partitions`."""
    return max(
        1,
        math.ceil(
            min(tasks_needed, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
    )


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as `64m`, `10MB` or `-1`, in bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
