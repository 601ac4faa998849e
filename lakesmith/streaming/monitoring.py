"""Streaming aggregation of statement counts, failures and durations by hour and tag family."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, substring_index, when
from pyspark.sql.streaming import StreamingQuery

from lakesmith.functions.times import floor_timestamp
from lakesmith.plans.runlog.log import (
    duration_ms,
    has_failed,
    has_valid_duration,
    read_log,
    seconds,
)
from lakesmith.sources.deliveries import split_by_boundaries
from lakesmith.streaming.batches import MicroBatch, StreamConfig
from lakesmith.streaming.files import replay
from lakesmith.tables.edits import upsert
from lakesmith.tables.lake import Lake

HOURLY_RUN_TIMES = "hourly_run_times"

# Replays batch statements by end time, so unfinished ones arrive in the last batch, weeks late.
LOG_BATCH_STARTS = (
    datetime(2025, 3, 10, 12, tzinfo=UTC),
    datetime(2025, 3, 20, 12, tzinfo=UTC),
)

_HOURLY_GROUP_KEYS = ["hour_start", "tag_family"]


def start_hourly_report(
    log: DataFrame, lake: Lake, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain the hourly report. Late rows update their hour, and duplicates are ignored."""
    statements = log.select(
        "query_id",
        floor_timestamp("created", timedelta(hours=1)).alias("hour_start"),
        substring_index("source_tag", "-", 1).alias("tag_family"),
        has_failed().alias("has_failed"),
        when(has_valid_duration(), duration_ms()).alias("ms"),
    )
    by_hour = statements.dropDuplicates(["query_id"]).groupBy(*_HOURLY_GROUP_KEYS)
    hourly_stats = by_hour.agg(
        count("*").alias("statements"),
        count_if("has_failed").alias("failed"),
        count("ms").alias("timed"),
        seconds(F.sum("ms")).alias("total_sec"),
        seconds(F.max("ms")).alias("max_sec"),
    )

    def upsert_batch(batch: MicroBatch) -> None:
        report = lake.gold(HOURLY_RUN_TIMES)
        batch.commit_once(
            report, lambda table: upsert(table, batch.rows, _HOURLY_GROUP_KEYS)
        )

    return schedule.start(hourly_stats, upsert_batch, stateful=True)


def stream_hourly_run_times(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the statement log, and return the stored report per UTC hour and tag family."""
    lake = lake or Lake.scratch(spark)
    table = lake.gold(HOURLY_RUN_TIMES)
    table.drop()
    log = read_log(spark, source_dir).drop("query_text")
    replay(
        partial(start_hourly_report, lake=lake),
        split_by_boundaries(log, "ended", LOG_BATCH_STARTS),
    )
    return table.read()
