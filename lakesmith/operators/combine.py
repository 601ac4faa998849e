"""DataFrame union helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Union `dfs`, prepending a `label_col` column that holds each DataFrame's key."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
