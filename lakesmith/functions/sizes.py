"""File size thresholds and unit conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1024 * 1024

# Size files to fill one scan task. Below a quarter of that, file open cost exceeds read cost.
TARGET_FILE_BYTES = 128 * MIB
SMALL_FILE_BYTES = 32 * MIB


def bytes_to_mib(size_in_bytes: Column, scale: int) -> Column:
    """Convert bytes to MiB, rounded to `scale` decimal places (HALF_UP)."""
    return F.round(size_in_bytes / MIB, scale)
