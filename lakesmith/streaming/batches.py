"""Exactly-once commits of micro-batches to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakesmith.tables.compaction import compact
from lakesmith.tables.table import Table

BATCHES_PER_COMPACTION = 50

# Spark local property that holds the running query's ID, which is stable across restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a crash, Spark retries the last batch with the same rows."""

    rows: DataFrame
    query_id: str
    number: int

    def commit_once(self, table: Table, write_fn: Callable[[Table], object]) -> None:
        """Call `write_fn` to make one commit to `table`, unless this batch already committed to it.

        The batch ID is recorded in the same commit, so the data and the ID are written atomically.
        """
        last_batch_key = f"last-batch.{self.query_id}"
        if int(table.setting(last_batch_key) or -1) < self.number:
            write_fn(table.stamping({last_batch_key: self.number}))

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append `df` idempotently for this batch, and periodically compact small files."""
        self.commit_once(table, lambda target: target.append(df))
        self.compact_when_due(table)

    def compact_when_due(self, table: Table) -> None:
        """Compact at a fixed batch interval. Runs in the stream, as tables are single-writer."""
        if (self.number + 1) % BATCHES_PER_COMPACTION == 0:
            compact(table)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval (such as `1 minute`) of a streaming query.

    Without an `interval`, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        df: DataFrame,
        handler: Callable[[MicroBatch], None],
        *,
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of `df` to `handler`.

        Each batch of a `stateful` stream is fully evaluated exactly once, whether `handler`
        reads it twice or not at all, because evaluation is what updates the state store.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            if stateful:
                batch_df.persist().count()
            try:
                handler(MicroBatch(batch_df, query_id, batch_id))
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(process_batch)
            .outputMode("update" if stateful else "append")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
