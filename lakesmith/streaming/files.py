"""Read Parquet file streams, and replay static tables as streams."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakesmith.operators import sizing
from lakesmith.operators.combine import union_all
from lakesmith.scratch import new_scratch_path
from lakesmith.streaming.batches import StreamConfig

# Cap the batch size when processing a backlog, to limit reprocessing after a restart.
MAX_BATCH_BYTES = 64 * 1024**3


def read_file_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at `location` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(location)


def replay(
    start_query: Callable[..., StreamingQuery], *inputs: Sequence[DataFrame]
) -> None:
    """Run a streaming query over static tables, each split into the same number of batches.

    `start_query` takes one stream per input and a `schedule`. After each batch is written, the
    query restarts from its checkpoint and runs until it has processed all available data.
    """
    spark = _create_sized_session([df for batches in inputs for df in batches])
    replay_dir = new_scratch_path(spark, "replay")
    schedule = StreamConfig(f"{replay_dir}/checkpoint")
    for batches in zip(*inputs, strict=True):
        streams = []
        for input_index, df in enumerate(batches):
            input_dir = f"{replay_dir}/inbox-{input_index}"
            df.write.parquet(input_dir, mode="append")
            streams.append(read_file_stream(spark, input_dir, df.schema))
        start_query(*streams, schedule=schedule).awaitTermination()


def _create_sized_session(batches: Sequence[DataFrame]) -> SparkSession:
    """Create a session with the caller's config and shuffle partitions sized to the total input.

    A streaming query keeps one state store per shuffle partition for its lifetime, and commits
    each one in every batch. Adaptive query execution cannot coalesce them.
    """
    parent = batches[0].sparkSession
    session = parent.newSession()
    for key, value in parent.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    row_count = union_all(df.select() for df in batches).count()
    num_tasks = max(
        row_count / sizing.rows_per_task(parent), parent.sparkContext.defaultParallelism
    )
    session.conf.set(
        "spark.sql.shuffle.partitions",
        sizing.estimate_partition_count(parent, num_tasks),
    )
    return session
