"""Audit the layer builds' implicit assumptions about the source and the rows they filter out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from lakesmith.functions.money import decimal_sum, line_revenue
from lakesmith.operators.combine import union_all
from lakesmith.operators.joins import lookup_join
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS, Question
from lakesmith.sources.literals import literal_rows
from lakesmith.sources.orders import OrderTables, read_order_source


def silver_row_accounting(
    spark: SparkSession, source_dir: str, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Total source lines and revenue by outcome: `kept` in Silver, or the first exclusion reason.

    Outcomes with no lines are included, and the counts sum to the source row count.
    """
    source = read_order_source(spark, source_dir)
    # At most three rows per order: ship date after the cutoff, on or before it, or null.
    line_totals = source.lineitem.groupBy(
        "orderkey", (col("shipdate") > question.cutoff).alias("ships_later")
    ).agg(count("*").alias("rows_cnt"), decimal_sum(line_revenue()).alias("revenue"))
    orders = lookup_join(
        source.orders.select(
            "orderkey", "custkey", "orderdate", lit(True).alias("has_order")
        ),
        source.customer.select(
            "custkey", "mktsegment", lit(True).alias("has_customer")
        ),
        "custkey",
        "left",
    )
    outcomes = {
        "no_order": col("has_order").isNull(),
        "no_customer": col("has_customer").isNull(),
        "other_segment": ~col("mktsegment").eqNullSafe(question.segment),
        "no_date": col("orderdate").isNull() | col("ships_later").isNull(),
        "ordered_later": col("orderdate") >= question.cutoff,
        "already_shipped": ~col("ships_later"),
        "kept": lit(True),
    }
    outcome = coalesce(*(when(condition, name) for name, condition in outcomes.items()))
    zero_counts = literal_rows(
        spark, [(name, 0) for name in outcomes], "outcome string, rows_cnt bigint"
    )
    return (
        line_totals.join(orders, "orderkey", "left")
        .select(outcome.alias("outcome"), "rows_cnt", "revenue")
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            F.sum("rows_cnt").alias("rows_cnt"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source rows that violate each of eight rules on keys, dates and amounts."""
    source = read_order_source(spark, source_dir)
    rule_counts = [
        _check_order_rules(source),
        _check_line_rules(source),
        _check_duplicate_rules(source.lineitem),
    ]
    return union_all(rule_counts)


def _check_order_rules(source: OrderTables) -> DataFrame:
    customers = source.customer.select("custkey", lit(True).alias("has_customer"))
    # Pre-aggregate to one row per customer to avoid join skew.
    order_counts = source.orders.groupBy("custkey").agg(
        count("*").alias("orders"), count_if(isnull("orderdate")).alias("undated")
    )
    order_count = col("orders")
    order_failures = {
        "order_customer": when(col("has_customer").isNull(), order_count),
        "order_date": col("undated"),
    }
    return _aggregate_rule_counts(
        order_counts.join(customers, "custkey", "left"), (order_count, order_failures)
    )


def _check_line_rules(source: OrderTables) -> DataFrame:
    has_valid_amounts = (col("extendedprice") >= 0) & col("discount").between(0, 1)
    # Pre-aggregate to one row per order and ship date to limit join skew.
    daily_counts = source.lineitem.groupBy("orderkey", "shipdate").agg(
        count("*").alias("lines"), count_if(has_valid_amounts).alias("sound_lines")
    )
    order_window = Window.partitionBy("orderkey").orderBy("shipdate")
    daily_counts = daily_counts.withColumn("day_no", row_number().over(order_window))
    orders = source.orders.select("orderkey", "orderdate", lit(True).alias("has_order"))
    line_count = col("lines")
    shipdate = col("shipdate")
    has_order = col("has_order")
    line_failures = {
        "line_order": when(has_order.isNull(), line_count),
        "line_amounts": line_count - col("sound_lines"),
        "line_shipdate": when(
            shipdate.isNull() | (shipdate < col("orderdate")), line_count
        ),
    }
    order_count = when(has_order & (coalesce("day_no", lit(1)) == 1), 1)
    return _aggregate_rule_counts(
        daily_counts.join(orders, "orderkey", "full"),
        (order_count, {"order_has_lines": when(line_count.isNull(), 1)}),
        (line_count, line_failures),
    )


def _check_duplicate_rules(lineitem: DataFrame) -> DataFrame:
    key_counts = lineitem.groupBy("orderkey", "linenumber").count()
    hash_counts = lineitem.groupBy(_row_hash(lineitem).alias("digest")).count()
    line_count = col("count")
    has_key = col("orderkey").isNotNull() & col("linenumber").isNotNull()
    rule_counts = [
        _aggregate_rule_counts(
            key_counts, (line_count, {"line_key_unique": when(has_key, line_count - 1)})
        ),
        _aggregate_rule_counts(
            hash_counts, (line_count, {"line_repeated": line_count - 1})
        ),
    ]
    return union_all(rule_counts)


def _row_hash(df: DataFrame) -> Column:
    """Hash a row of numbers, dates and strings with SHA-256 to avoid shuffling the full row.

    Two rows serialize identically if and only if `distinct` treats them as equal. Strings are
    length-prefixed so they cannot be confused with a null or with multiple values, and -0.0 is
    normalized to 0.0.
    """

    def serialize(name: str, data_type: str) -> Column:
        value = col(name)
        if data_type == "string":
            value = concat(octet_length(value).cast("string"), lit(":"), value)
        elif data_type == "double":
            value = when(value == 0, 0.0).otherwise(value)
        return coalesce(value.cast("string"), lit(""))

    return unhex(
        sha2(concat_ws("|", *(serialize(*column) for column in df.dtypes)), 256)
    )


def _aggregate_rule_counts(
    df: DataFrame, *checks: tuple[Column, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per rule with the number of source rows checked and failed.

    Each check pairs a checked-row count with a mapping of rule names to failed-row counts. These
    expressions are summed over `df`.
    """

    def sum_or_zero(row_count: Column) -> Column:
        return coalesce(F.sum(row_count), lit(0))

    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            sum_or_zero(checked_count).alias("checked_rows"),
            sum_or_zero(failed_count).alias("failed_rows"),
        )
        for checked_count, failures_by_rule in checks
        for name, failed_count in failures_by_rule.items()
    ]
    return df.agg(array(*rule_counts).alias("rules")).select(inline("rules"))
