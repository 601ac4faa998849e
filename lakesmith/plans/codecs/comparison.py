"""Full benchmark: rewrite Bronze with each codec and measure size, write time and query time."""

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from lakesmith.functions.sizes import bytes_to_mib
from lakesmith.operators.combine import union_all
from lakesmith.plans.medallion.bronze import read_bronze, with_provenance
from lakesmith.plans.medallion.direct import shipping_priority
from lakesmith.plans.runlog.trials import CODECS, LOAD_TAG_PREFIX, QUERY_TAG_PREFIX
from lakesmith.sources.literals import literal_rows
from lakesmith.sources.orders import read_for_loading
from lakesmith.sources.schemas import SCHEMAS
from lakesmith.tables import metadata
from lakesmith.tables.lake import Lake
from lakesmith.tables.table import DEFAULT_CODEC

TRIAL_RESULTS = "codec_trials"
TRIAL_LOG = "codec_trial_log"


class Stopwatch:
    """Times tagged actions and records each timing as a statement log row."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._rows = []

    def run(
        self, tag: str, statement: str, action: Callable[[], Any]
    ) -> tuple[Any, float]:
        """Run `action` with `tag` on its Spark jobs, and return its result and elapsed seconds."""
        sc = self._spark.sparkContext
        sc.addJobTag(tag)
        started_at = datetime.now(UTC)
        timer_start = time.perf_counter()
        try:
            result = action()
            elapsed = time.perf_counter() - timer_start
        finally:
            sc.removeJobTag(tag)
        timestamps = (started_at, started_at, started_at + timedelta(seconds=elapsed))
        self._rows.append(
            (uuid.uuid4().hex, tag, statement, "FINISHED", None, *timestamps)
        )
        return result, elapsed

    def log(self) -> DataFrame:
        """Return all recorded timings in the schema that the statement log reports expect."""
        return literal_rows(self._spark, self._rows, SCHEMAS["run_log"])


def codec_comparison(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    codecs: Sequence[str] = CODECS,
    warm_runs: int = 3,
) -> DataFrame:
    """Load and query Bronze with each codec, and return the size and timings per codec.

    An unreported load and query run first in scratch space, so warm-up does not bias any codec.
    Bronze keeps the last codec tested, which is the lake's configured codec if it is in `codecs`.
    Results are appended to the Gold table `codec_trials`. Every table load and query run, including
    the `warm_runs` repeats, is appended to `codec_trial_log`.
    """
    lake = lake or Lake.scratch(spark)
    source = read_for_loading(spark, source_dir)
    configured_codec = lake.codecs.get("bronze", DEFAULT_CODEC).upper()
    ordered_codecs = sorted(
        map(str.upper, codecs), key=lambda codec: codec == configured_codec
    )
    _warm_up(spark, source, configured_codec)
    stopwatch = Stopwatch(spark)
    trials = [
        _run_trial(lake, source, codec, warm_runs, stopwatch)
        for codec in ordered_codecs
    ]
    lake.gold(TRIAL_LOG).append(stopwatch.log().hint("rebalance"))
    results_table = lake.gold(TRIAL_RESULTS)
    snapshot_id = results_table.append(
        union_all(trials).withColumn("measured_at", current_timestamp())
    )
    return results_table.read_written(snapshot_id).drop("measured_at")


def _warm_up(spark: SparkSession, source: Mapping[str, DataFrame], codec: str) -> None:
    """Run the benchmarked load and query once in scratch space."""
    scratch_lake = Lake.scratch(spark)
    _time_bronze_load(scratch_lake, source, codec, Stopwatch(spark))
    shipping_priority(read_bronze(scratch_lake)).collect()


def _time_bronze_load(
    lake: Lake, source: Mapping[str, DataFrame], codec: str, stopwatch: Stopwatch
) -> float:
    """Load Bronze tables sequentially so timings do not overlap, and return the total seconds."""
    lake = lake.with_codec("bronze", codec)
    write_sec = 0.0
    for name, df in source.items():
        load = partial(lake.bronze(name).replace, with_provenance(df))
        statement = f"CREATE TABLE bronze.{lake.namespace}.{name}"
        write_sec += stopwatch.run(LOAD_TAG_PREFIX + codec, statement, load)[1]
    return write_sec


def _run_trial(
    lake: Lake,
    source: Mapping[str, DataFrame],
    codec: str,
    warm_runs: int,
    stopwatch: Stopwatch,
) -> DataFrame:
    """Benchmark one codec and return its metrics as a single row."""
    write_sec = _time_bronze_load(lake, source, codec, stopwatch)
    bronze = read_bronze(lake)

    def time_query(phase: str) -> tuple[list, float]:
        tag = f"{QUERY_TAG_PREFIX}{codec}-{phase}"
        return stopwatch.run(
            tag, "shipping priority", lambda: shipping_priority(bronze).collect()
        )

    ranking, query_sec = time_query("cold")
    for run_no in range(1, warm_runs + 1):
        time_query(f"warm{run_no}")

    revenues = [
        Decimal(repr(order.revenue)) for order in ranking if order.revenue is not None
    ]
    rows_cnt = union_all(df.select() for df in bronze).count()
    return union_all(metadata.files(lake.bronze(name)) for name in source).agg(
        lit(codec).alias("codec"),
        lit(rows_cnt).cast("bigint").alias("rows_cnt"),
        lit(float(sum(revenues)) if revenues else None)
        .cast("double")
        .alias("top_revenue"),
        bytes_to_mib(F.sum("file_size_in_bytes"), 1).alias("bronze_mb"),
        lit(write_sec).alias("write_sec"),
        lit(query_sec).alias("query_sec"),
    )
