"""Range partitioning on an integer key, so that changing a few keys rewrites only a few folders."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, percentile_approx, pmod

# The hidden partition column used in folder names. It is not part of the table schema.
RANGE_COLUMN = "key_range"

ROWS_PER_RANGE = 2_000_000
MIN_RANGES = 16
MIN_RANGE_WIDTH = 256


@dataclass(frozen=True)
class KeyRanges:
    """A partition spec that groups `key` into ranges of `width` consecutive values.

    Partition IDs wrap around at `count`, which caps the number of partitions.
    """

    key: str
    width: int
    count: int

    @classmethod
    def fitted(cls, df: DataFrame, key: str) -> Self:
        """Fit ranges that split `df` into file-sized parts, ignoring outliers, with room to grow."""
        row_count, bounds = df.agg(
            F.count(key), percentile_approx(key, [0.01, 0.99], 1000)
        ).first()
        num_ranges = max(MIN_RANGES, math.ceil(row_count / ROWS_PER_RANGE))
        width = max(
            MIN_RANGE_WIDTH, (bounds[1] - bounds[0]) // num_ranges if row_count else 0
        )
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(key, width, max(num_ranges, shuffle_partitions))

    def number(self, key: Column) -> Column:
        """Return the partition ID for `key`, treating null as 0."""
        quotient = call_function("div", coalesce(key, lit(0)), lit(self.width))
        return pmod(quotient, lit(self.count))
