"""Timing reports for the compression codec benchmarks.

A benchmark loads Bronze under the tag `load-<CODEC>` and then runs the ranking query under the tags
`q3-<CODEC>-cold`, `q3-<CODEC>-warm1` and so on.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_extract,
    when,
)

from lakesmith.functions.statements import extract_first_bronze_table
from lakesmith.operators.intervals import count_overlaps
from lakesmith.operators.summaries import compute_exact_medians
from lakesmith.plans.runlog.log import (
    duration_ms,
    deduplicate_statements,
    has_valid_duration,
    read_log,
    seconds,
)
from lakesmith.sources.literals import literal_rows
from lakesmith.sources.orders import OrderTables
from lakesmith.tables.lake import DEFAULT_NAMESPACE, Lake
from lakesmith.tables.table import Table

CODECS = ("GZIP", "SNAPPY", "NONE", "ZSTD")
LOAD_TAG_PREFIX = "load-"
QUERY_TAG_PREFIX = "q3-"

WRITE_TIMES = "write_times"
QUERY_TIMES = "query_times"


def extract_write_times(
    log: DataFrame, codecs: Sequence[str] = CODECS, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return the Bronze table and duration of each CREATE TABLE in the benchmark loads."""
    is_benchmark = col("source_tag").isin([LOAD_TAG_PREFIX + codec for codec in codecs])
    return deduplicate_statements(
        log.filter(is_benchmark & _is_create_table()),
        col("source_tag").alias("source"),
        extract_first_bronze_table("query_text", namespace).alias("tbl"),
        seconds(duration_ms()).alias("write_sec"),
        "created",
    )


def extract_query_times(log: DataFrame, codecs: Sequence[str] = CODECS) -> DataFrame:
    """Return the state and duration of each benchmark query run, including unfinished runs."""
    is_benchmark = lit(False)
    for codec in codecs:
        is_benchmark |= col("source_tag").startswith(f"{QUERY_TAG_PREFIX}{codec}-")
    return deduplicate_statements(
        log.filter(is_benchmark),
        col("source_tag").alias("source"),
        col("run_state").alias("state"),
        seconds(duration_ms()).alias("exec_sec"),
        "created",
    )


def build_codec_scorecard(
    log: DataFrame, codecs: Sequence[str] = CODECS, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return one row per codec with its median Bronze load, cold query and warm query times.

    `write_sec` is the sum of the three tables' medians, and is null unless all three were loaded.
    """
    tables = OrderTables._fields
    codec_pattern = "|".join(map(re.escape, codecs))
    tag_pattern = rf"\A(?:{LOAD_TAG_PREFIX}({codec_pattern})\z|{QUERY_TAG_PREFIX}({codec_pattern})-(cold\z|warm))"
    load_codec, query_codec, phase = (
        regexp_extract("source_tag", tag_pattern, group) for group in (1, 2, 3)
    )
    table = extract_first_bronze_table("query_text", namespace)
    step = when(phase != "", phase).when(
        (load_codec != "") & _is_create_table() & table.isin(*tables), table
    )
    runs = deduplicate_statements(
        log.filter(has_valid_duration() & col("source_tag").rlike(tag_pattern)),
        concat(load_codec, query_codec).alias("codec"),
        step.alias("step"),
        duration_ms().alias("ms"),
    ).filter(col("step").isNotNull())

    def step_metric(column: str, *steps: str) -> Column:
        return when(col("step").isin(*steps), col(column))

    def count_runs(*steps: str) -> Column:
        return coalesce(F.sum(step_metric("values", *steps)), lit(0))

    all_loaded = count(step_metric("median", *tables)) == len(tables)
    codec_placeholders = literal_rows(
        log.sparkSession, [(codec,) for codec in codecs], "codec string"
    )
    return (
        compute_exact_medians(runs, ["codec", "step"], "ms")
        .unionByName(codec_placeholders, allowMissingColumns=True)
        .groupBy("codec")
        .agg(
            count_runs(*tables).alias("loads"),
            when(all_loaded, seconds(F.sum(step_metric("median", *tables)))).alias(
                "write_sec"
            ),
            count_runs("cold").alias("cold_runs"),
            seconds(F.max(step_metric("median", "cold"))).alias("cold_sec"),
            count_runs("warm").alias("warm_runs"),
            seconds(F.max(step_metric("median", "warm"))).alias("warm_sec"),
            seconds(F.max(step_metric("least", "warm"))).alias("warm_min_sec"),
            seconds(F.max(step_metric("greatest", "warm"))).alias("warm_max_sec"),
        )
    )


def write_time_report(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    codecs: Sequence[str] = CODECS,
) -> DataFrame:
    """Append per-table benchmark load times to the report table and return the new rows."""
    lake = lake or Lake.scratch(spark)
    write_times = extract_write_times(
        read_log(spark, source_dir), codecs, lake.namespace
    )
    return _append_to_report(lake.gold(WRITE_TIMES), write_times)


def query_time_report(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    codecs: Sequence[str] = CODECS,
) -> DataFrame:
    """Append the cold and warm query runs to the report table and return the new rows."""
    lake = lake or Lake.scratch(spark)
    return _append_to_report(
        lake.gold(QUERY_TIMES), extract_query_times(read_log(spark, source_dir), codecs)
    )


def codec_scorecard(
    spark: SparkSession, source_dir: str, codecs: Sequence[str] = CODECS
) -> DataFrame:
    """Summarize all logged benchmarks as median load, cold and warm times per codec."""
    return build_codec_scorecard(read_log(spark, source_dir), codecs)


def benchmark_interference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the other statements that overlap each benchmark query, to explain noisy timings."""
    tag = col("source_tag")
    intervals = deduplicate_statements(
        read_log(spark, source_dir).filter(col("ended") > col("started")),
        when(tag.startswith(QUERY_TAG_PREFIX), tag).alias("source"),
        "started",
        "ended",
    )
    return count_overlaps(
        intervals, "started", "ended", col("source").isNotNull()
    ).select(
        "query_id",
        "source",
        seconds(duration_ms()).alias("exec_sec"),
        "overlapping",
        "running_at_start",
    )


def _is_create_table() -> Column:
    return col("query_text").startswith("CREATE TABLE")


def _append_to_report(report: Table, df: DataFrame) -> DataFrame:
    return report.read_written(report.append(df.orderBy("created", "query_id")))
