"""Monetary amounts are stored as doubles but summed as decimals.

Floating-point sums depend on evaluation order, which varies with partitioning and task retries.
Decimal sums are deterministic, so a rebuilt table can be reconciled exactly with its source.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

# Price and discount each have scale 2, so revenue has scale 4.
REVENUE_SCALE = 4

# Below this unscaled value, floating-point error is well within the 0.25 tolerance in `to_decimal`.
_MAX_SAFE_UNSCALED_VALUE = 1e14


def line_revenue() -> Column:
    """Return an order line's discounted price as an unrounded double."""
    return col("extendedprice") * (1 - col("discount"))


def to_decimal(amount: Column | str, scale: int = REVENUE_SCALE) -> Column:
    """Convert a double to a decimal of the given scale (HALF_UP). Non-finite values become null.

    Spark casts doubles to decimals via a string. Nearly all amounts already fit the target scale,
    and converting those via an integer instead halves the runtime of a scan and sum.

    Amounts and their sums must fit in 38 digits, so revenue of 1e34 or more raises an error.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    target_type = f"decimal(38,{scale})"
    shifted = amount * 10**scale
    unscaled = rint(shifted)
    use_fast_path = (F.abs(shifted - unscaled) < 0.25) & (
        F.abs(unscaled) < _MAX_SAFE_UNSCALED_VALUE
    )
    fast_value = unscaled.cast("bigint").cast("decimal(18,0)") * Decimal(1).scaleb(
        -scale
    )
    return when(use_fast_path, fast_value.cast(target_type)).otherwise(
        amount.cast(target_type)
    )


def decimal_sum(amount: Column | str, scale: int = REVENUE_SCALE) -> Column:
    """Sum a double column as decimals, returning null if there are no non-null values."""
    return F.sum(to_decimal(amount, scale))


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount to two places (HALF_UP) and cast it to double."""
    return F.round(amount, 2).cast("double")
