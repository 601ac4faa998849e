"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, grouped by application."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_root(spark)}/lakesmith-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, freezes any results that
    depend on partitioning, and gives the optimizer accurate size statistics for downstream joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_root()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="lakesmith-")
