"""Tests for duplicate line item detection in the source audit."""

from datetime import date
from math import inf, nan, nextafter

import pyarrow as pa
import pyarrow.parquet as pq

from lakesmith.plans.quality.audit import source_key_audit
from lakesmith.sources.orders import read_order_source
from tests.support import write_source


def collect_rule_counts(spark, source_dir) -> dict[str, tuple]:
    return {
        row.rule_name: row[1:] for row in source_key_audit(spark, source_dir).collect()
    }


def test_lines_are_duplicates_only_if_all_columns_match(
    spark, odd_source, tmp_path, cramped
):
    values_by_type = {
        "bigint": [1, 11, 2**63 - 1, 2**63 - 2],
        "int": [1, 11],
        "double": [0.0, -0.0, 0.1, nextafter(0.1, 1), nan, -nan, inf, -inf],
        "date": [date(1995, 3, 15), date(95, 3, 15)],
        "string": ["", " ", "a", "a ", "A", "null", "|", "0:"],
    }
    dtypes = read_order_source(spark, odd_source).lineitem.dtypes
    lines = [
        {},
        *({name: value} for name, dtype in dtypes for value in values_by_type[dtype]),
    ]
    for shipmode, remark in [
        ("a|b", "c"),
        ("a", "b|c"),
        ("a|1:b", None),
        ("a", "b"),
        ("ab", ""),
    ]:
        lines.append(
            {"orderkey": 1, "linenumber": 1, "shipmode": shipmode, "remark": remark}
        )
    source_dir = write_source(tmp_path, src_lineitem=lines * 2)

    total_count = 2 * len(lines)
    distinct_count = read_order_source(spark, source_dir).lineitem.distinct().count()
    rule_counts = collect_rule_counts(spark, source_dir)
    assert rule_counts["line_repeated"] == (total_count, total_count - distinct_count)
    assert rule_counts["line_key_unique"] == (total_count, 9)


def test_invalid_utf8_strings_are_compared_bytewise(spark, tmp_path):
    source_dir = write_source(tmp_path)
    # These corrupted remarks are synthetic test data.
    remarks = pa.array([b"\xff", b"\xfe", b"\xfe", "\ufffd".encode()]).view(pa.string())
    pq.write_table(pa.table({"remark": remarks}), tmp_path / "src_lineitem.parquet")
    assert collect_rule_counts(spark, source_dir)["line_repeated"] == (4, 1)
