"""Parse orders from unquoted, pipe-delimited text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from lakesmith.sources.schemas import ORDER_COLUMNS

SEPARATOR_PATTERN = r"\|"

# Validation regex and data type for each typed field. The other fields are free text.
FIELD_FORMATS = {
    "orderkey": (r"[0-9]{1,18}", "bigint"),
    "custkey": (r"[0-9]{1,18}", "bigint"),
    "totalprice": (r"-?[0-9]{1,15}(\.[0-9]+)?", "double"),
    "orderdate": (r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
    "shippriority": (r"[0-9]{1,9}", "int"),
}


def parse_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding `status` and the nine typed order columns.

    `status` is `blank`, `field_count`, `header`, `bad_value` or `ok`, whichever applies first.
    The order columns are populated for `ok` lines only. Values are not trimmed, and empty fields
    become null. Spark's CSV reader is not used because it accepts padded numbers and partial dates.
    """
    raw_fields = {
        name: nullif(get("_fields", index), lit(""))
        for index, name in enumerate(ORDER_COLUMNS)
    }
    has_bad_value = col("orderkey").isNull()
    for name in FIELD_FORMATS:
        has_bad_value |= raw_fields[name].isNotNull() & col(name).isNull()
    status = (
        when(col("raw_line").isNull() | (col("raw_line") == ""), "blank")
        .when(size("_fields") != len(ORDER_COLUMNS), "field_count")
        .when(raw_fields["orderkey"] == "orderkey", "header")
        .when(has_bad_value, "bad_value")
        .otherwise("ok")
    )
    validated_columns = [
        when(col("status") == "ok", col(name)).alias(name) for name in ORDER_COLUMNS
    ]
    return (
        raw_lines.withColumn("_fields", split("raw_line", SEPARATOR_PATTERN))
        .withColumns(
            {
                name: _parse_field(name, raw_value)
                for name, raw_value in raw_fields.items()
            }
        )
        .withColumn("status", status)
        .select(*raw_lines.columns, "status", *validated_columns)
    )


def _parse_field(name: str, raw_value: Column) -> Column:
    """Parse a field's value, returning null if it does not match the expected format."""
    if name not in FIELD_FORMATS:
        return raw_value
    pattern, data_type = FIELD_FORMATS[name]
    return when(raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(data_type))
