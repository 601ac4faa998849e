"""Reports on refresh runs and statement durations per source tag."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx, when

from lakesmith.operators.intervals import summarize_sessions
from lakesmith.plans.runlog.log import (
    duration_ms,
    deduplicate_statements,
    has_failed,
    has_valid_duration,
    read_log,
    seconds,
)
from lakesmith.tables.lake import LAYERS

REFRESH_TAG_PREFIX = "refresh-"

QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def refresh_run_report(
    spark: SparkSession, source_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each refresh tag's statements into runs, with failure counts and time per layer.

    A run ends when the tag's next statement is submitted more than `gap_minutes` later.
    """
    layer_durations = {
        f"{layer}_sec": when(
            has_valid_duration()
            & col("query_text").startswith(f"CREATE TABLE {layer}."),
            duration_ms(),
        ).otherwise(0)
        for layer in LAYERS
    }
    metrics = {
        "statements": lit(1),
        "failed": has_failed().cast("int"),
        **layer_durations,
    }
    statements = deduplicate_statements(
        read_log(spark, source_dir).filter(
            col("source_tag").startswith(REFRESH_TAG_PREFIX)
        ),
        col("source_tag").alias("source"),
        "created",
        "ended",
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    runs = summarize_sessions(
        statements,
        "source",
        "created",
        timedelta(minutes=gap_minutes),
        sums={name: col(name) for name in metrics},
        maxima={"run_end": col("ended")},
    )
    return runs.select(
        "source",
        col("session_start").alias("run_start"),
        "run_end",
        "statements",
        "failed",
        *(seconds(col(name)).alias(name) for name in layer_durations),
    )


def approx_run_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and tail durations of each tag's finished statements.

    Each task pre-aggregates its rows into a sketch, so high-volume tags do not skew the shuffle.
    """
    runs = deduplicate_statements(
        read_log(spark, source_dir).filter(has_valid_duration()),
        "source_tag",
        duration_ms().alias("ms"),
    )
    quantiles_ms = percentile_approx("ms", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return runs.groupBy("source_tag").agg(
        count("*").alias("runs"),
        *(
            seconds(quantiles_ms[index]).alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )
