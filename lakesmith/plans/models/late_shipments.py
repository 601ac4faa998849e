"""Predict which order lines will ship after their commit date from features known at order time."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, lit, when

from lakesmith.operators.joins import lookup_join
from lakesmith.plans.models import traits
from lakesmith.scratch import materialize
from lakesmith.sources.parquet import read_table

FEATURE_COLUMNS = ("shipmode", "orderpriority", "lead_weeks", "quantity_band")

# Lead times over a quarter indicate standing orders or placeholder dates, so they share a bucket.
MAX_LEAD_WEEKS = 13
QUANTITY_STEP, MAX_QUANTITY_BAND = 10, 10


def build_labelled_lines(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Build features and the `is_late` label for the lines of `orders` with no missing dates."""
    lines = lineitem.dropna(subset=["shipdate", "commitdate"]).select(
        "orderkey",
        "linenumber",
        "commitdate",
        "shipmode",
        _bucketize(col("quantity"), QUANTITY_STEP, MAX_QUANTITY_BAND).alias(
            "quantity_band"
        ),
        (col("shipdate") > col("commitdate")).alias("is_late"),
    )
    order_headers = orders.dropna(subset=["orderdate"]).select(
        "orderkey", "orderdate", "orderpriority"
    )
    lead_weeks = _bucketize(datediff("commitdate", "orderdate"), 7, MAX_LEAD_WEEKS)
    return lookup_join(lines, order_headers, "orderkey").withColumn(
        "lead_weeks", lead_weeks
    )


def fit_late_shipment_model(lines: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on labelled lines, or return None if the input is empty."""
    training_data = lines.groupBy(
        *FEATURE_COLUMNS, col("is_late").cast("double").alias(traits.LABEL_COLUMN)
    ).agg(count("*").alias(traits.WEIGHT_COLUMN))
    estimator = LogisticRegression(
        family="binomial",
        weightCol=traits.WEIGHT_COLUMN,
        regParam=0.001,
        maxIter=50,
        tol=1e-5,
    )
    return traits.fit(materialize(training_data), FEATURE_COLUMNS, estimator)


def predict_late_shipments(model: PipelineModel | None, lines: DataFrame) -> DataFrame:
    """Add the predicted probability `p_late` to `lines`, defaulting to 0.5 if `model` is None."""
    if model is None:
        return lines.withColumn("p_late", lit(0.5))
    p_late = F.round(vector_to_array(col("probability"))[1], 6)
    return traits.score(model, lines, FEATURE_COLUMNS).select(
        *lines.columns, p_late.alias("p_late")
    )


def late_shipment_model(
    spark: SparkSession, source_dir: str, train_before: date = date(1995, 7, 1)
) -> DataFrame:
    """Train on orders placed before `train_before` and score the lines of all later orders."""
    lineitem = read_table(spark, source_dir, "src_lineitem")
    orders = read_table(spark, source_dir, "src_orders")
    is_training = col("orderdate") < train_before
    model = fit_late_shipment_model(
        build_labelled_lines(lineitem, orders.filter(is_training))
    )
    scored = predict_late_shipments(
        model, build_labelled_lines(lineitem, orders.filter(~is_training))
    )
    return scored.select("orderkey", "linenumber", "commitdate", "is_late", "p_late")


def _bucketize(value: Column, width: int, max_bucket: int) -> Column:
    """Return the fixed-width bucket index of `value`, clamped to [-1, `max_bucket`]."""
    bucket = floor(value / width)
    return when(bucket < 0, -1).when(bucket > max_bucket, max_bucket).otherwise(bucket)
