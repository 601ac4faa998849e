"""Parameters and sort order for ranking unshipped orders by revenue."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import asc, desc_nulls_last

RANKING_COLUMNS = ("orderkey", "revenue", "orderdate", "shippriority")


@dataclass(frozen=True)
class Question:
    """Parameters for selecting the `top` orders in a market `segment`.

    Orders placed before `cutoff` are ranked by the revenue of their lines shipped after it.
    The defaults are the validation values of TPC-H query 3.
    """

    segment: str = "BUILDING"
    cutoff: date = date(1995, 3, 15)
    top: int = 10


DEFAULT_RANKING_PARAMS = Question()


def ranking_order() -> list[Column]:
    """Return a deterministic sort order: highest revenue, then oldest order, then order key."""
    return [desc_nulls_last("revenue"), asc("orderdate"), asc("orderkey")]
