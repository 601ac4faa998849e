"""Predict a statement's run time from its SQL text, source tag and submission time."""

from datetime import UTC, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    unix_micros,
)

from lakesmith.functions.statements import TABLE_NAME_PATTERN
from lakesmith.functions.times import to_microseconds, integer_divide
from lakesmith.plans.models import traits
from lakesmith.plans.runlog.log import (
    duration_ms,
    deduplicate_statements,
    has_finished,
    read_log,
    seconds,
)
from lakesmith.scratch import materialize

FEATURE_COLUMNS = ("verb", "work", "codec_work", "phase", "hour_of_day")

# A statement is slow if its run time exceeds this multiple of the prediction.
SLOW_FACTOR = 3

# Lower bound for predictions, since durations are logged in whole milliseconds.
MIN_DURATION_SECONDS = 0.001

# Captures the first keyword after any leading whitespace and comments.
_SQL_VERB_PATTERN = r"\A(?:\s++|--[^\n]*+|(?s:/\*.*?\*/))*+([a-z]+)"

# Captures the codec from the tag of a benchmark load or query.
_BENCHMARK_CODEC_PATTERN = r"\A\s*(?:load|q3)[-_]([a-z0-9]+)"


def build_labelled_statements(query_log: DataFrame) -> DataFrame:
    """Build features and `exec_sec` for finished statements with a positive duration."""
    return deduplicate_statements(
        query_log.filter(has_finished() & (duration_ms() > 0)),
        "created",
        seconds(duration_ms()).alias("exec_sec"),
        *(feature.alias(name) for name, feature in _build_statement_features().items()),
    )


def fit_run_time_model(statements: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on log-transformed durations, so effects are multiplicative."""
    training_data = statements.groupBy(*FEATURE_COLUMNS).agg(
        avg(log("exec_sec")).alias(traits.LABEL_COLUMN),
        count("*").alias(traits.WEIGHT_COLUMN),
    )
    estimator = LinearRegression(
        weightCol=traits.WEIGHT_COLUMN, regParam=0.001, solver="l-bfgs", tol=1e-5
    )
    return traits.fit(materialize(training_data), FEATURE_COLUMNS, estimator)


def predict_run_times(model: PipelineModel | None, statements: DataFrame) -> DataFrame:
    """Add `predicted_sec` to `statements`, defaulting to 1.0 if `model` is None."""
    if model is None:
        return statements.withColumn("predicted_sec", lit(1.0))
    predicted_sec = greatest(F.round(exp("prediction"), 6), lit(MIN_DURATION_SECONDS))
    scored = traits.score(model, statements, FEATURE_COLUMNS)
    return scored.select(*statements.columns, predicted_sec.alias("predicted_sec"))


def run_time_model(
    spark: SparkSession,
    source_dir: str,
    train_before: datetime = datetime(2025, 3, 22, tzinfo=UTC),
) -> DataFrame:
    """Train on statements created before `train_before`, then score the rest and flag slow ones."""
    statements = build_labelled_statements(read_log(spark, source_dir))
    is_training = col("created") < train_before
    model = fit_run_time_model(statements.filter(is_training))
    is_slow = col("exec_sec") > SLOW_FACTOR * col("predicted_sec")
    return predict_run_times(model, statements.filter(~is_training)).select(
        "query_id", "exec_sec", "predicted_sec", is_slow.alias("is_slow")
    )


def _build_statement_features() -> dict[str, Column]:
    text = lower("query_text")
    tag = lower("source_tag")
    verb = regexp_extract(text, _SQL_VERB_PATTERN, 1)
    # Keep only the layer and table name prefix, since namespaces behave alike, as do marts.
    table_group = regexp_replace(
        regexp_extract(text, TABLE_NAME_PATTERN, 0), r"\.\w+\.([^_]*).*", ".$1"
    )
    micros_since_midnight = pmod(
        unix_micros("created"), lit(to_microseconds(timedelta(days=1)))
    )
    return {
        "verb": verb,
        "work": concat_ws(" ", verb, table_group),
        "codec_work": concat_ws(
            " ", verb, regexp_extract(tag, _BENCHMARK_CODEC_PATTERN, 1)
        ),
        "phase": regexp_extract(tag, "[-_](cold|warm)", 1),
        "hour_of_day": integer_divide(
            micros_since_midnight, to_microseconds(timedelta(hours=1))
        ),
    }
