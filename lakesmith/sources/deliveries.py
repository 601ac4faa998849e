"""Split a table into batches by arrival time, for incremental loading or replay."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# The change feed is applied in monthly batches: January 1996, February, and everything after.
CHANGE_BATCH_STARTS = (
    datetime(1996, 2, 1, tzinfo=UTC),
    datetime(1996, 3, 1, tzinfo=UTC),
)


def split_by_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[date]
) -> list[DataFrame]:
    """Split `df` on `column`: one batch before the first boundary, and one starting at each.

    Every row belongs to exactly one batch. Rows with a null `column` go into the last one.
    """
    if not boundaries:
        return [df]
    boundaries = sorted(boundaries)
    split_col = col(column)
    conditions = [
        split_col < boundaries[0],
        *(
            (split_col >= start) & (split_col < end)
            for start, end in pairwise(boundaries)
        ),
        (split_col >= boundaries[-1]) | split_col.isNull(),
    ]
    return [df.filter(condition) for condition in conditions]
