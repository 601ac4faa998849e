"""A small source dataset in which nearly every row is a boundary case or malformed.

All data is synthetic, including the logged statements and the corrupted text.
"""

from datetime import UTC, date, datetime, timedelta
from itertools import count

CUTOFF = date(1995, 3, 15)
DAY = timedelta(days=1)
BEFORE, AFTER = CUTOFF - DAY, CUTOFF + DAY
HOT_ORDER, HOT_CUSTOMER = 100, 1
EDGE_CASE_TEXT = 'tab\t "quote" \nline ヌモラ ' + "x" * 11_000


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def customer(custkey, mktsegment="BUILDING", acctbal=10.0, **overrides):
    return {
        "custkey": custkey,
        "mktsegment": mktsegment,
        "acctbal": acctbal,
    } | overrides


def make_order(orderkey, custkey=HOT_CUSTOMER, orderdate=BEFORE, **overrides):
    defaults = {"shippriority": 0, "orderpriority": "3-NORMAL", "totalprice": 100.0}
    return (
        {"orderkey": orderkey, "custkey": custkey, "orderdate": orderdate}
        | defaults
        | overrides
    )


def line(orderkey, extendedprice=100.0, shipdate=AFTER, **overrides):
    defaults = {
        "linenumber": 1,
        "quantity": 1.0,
        "discount": 0.0,
        "tax": 0.0,
        "returnflag": "N",
        "commitdate": AFTER,
        "receiptdate": shipdate,
    }
    base_fields = {
        "orderkey": orderkey,
        "extendedprice": extendedprice,
        "shipdate": shipdate,
    }
    return base_fields | defaults | overrides


def change(change_id, op, orderkey, changed_at, arrived_at=None, **overrides):
    payload = (
        {"orderkey": orderkey} | overrides
        if op == "D"
        else make_order(orderkey, **overrides)
    )
    timestamps = {"changed_at": changed_at, "arrived_at": arrived_at or changed_at}
    return {"change_id": change_id, "op": op} | timestamps | payload


_query_id_counter = count(1)
DEFAULT_START_TIME = utc(2025, 3, 3, 9)


def make_statement(tag, query_text="SELECT 1", at=0.0, seconds=1.0, state="FINISHED"):
    started_at = DEFAULT_START_TIME + timedelta(seconds=at)
    return {
        "query_id": f"q{next(_query_id_counter)}",
        "source_tag": tag,
        "query_text": query_text,
        "run_state": state,
        "created": started_at,
        "started": started_at,
        "ended": None if seconds is None else started_at + timedelta(seconds=seconds),
    }


def make_catalog_table(table_id, qualified_name, schema_no=0):
    name_parts = dict(
        zip(("layer", "schema_name", "table_name"), qualified_name.split("."))
    )
    return {
        "table_id": table_id,
        "schema_no": schema_no,
        "created_at": utc(2025, 1, 1),
    } | name_parts


def make_schema_version(table_id, schema_no, *fields):
    keys = ("field_no", "column_name", "data_type")
    return [
        dict(
            zip(keys, field),
            table_id=table_id,
            schema_no=schema_no,
            column_pos=position,
        )
        for position, field in enumerate(fields, 1)
    ]


def make_snapshot(
    table_id,
    snapshot_id,
    parent_id,
    committed_at,
    total_records=100,
    operation="append",
):
    return {
        "snapshot_id": snapshot_id,
        "table_id": table_id,
        "parent_id": parent_id,
        "operation": operation,
        "committed_at": committed_at,
        "schema_no": 0,
        "total_records": total_records,
    }


def make_ref(table_id, snapshot_id, name="main"):
    ref_type = "BRANCH" if name.lower() == "main" else "TAG"
    return {
        "table_id": table_id,
        "ref_name": name,
        "ref_type": ref_type,
        "snapshot_id": snapshot_id,
    }


def make_records(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


CUSTOMERS = [
    customer(HOT_CUSTOMER, remark=EDGE_CASE_TEXT),
    customer(2, acctbal=-0.01, remark="NULL"),
    customer(3, "building", None, remark=""),
    customer(4, "BUILDING ", -5.0),
    customer(5, None, 0.0),
    customer(6, ""),
    customer(7, "MACHINERY"),
    customer(8, acctbal=None),
]

# Orders 1 to 12 tie on revenue, so there are more ties than the top-N limit can hold.
ORDERS = [
    *(make_order(key, orderdate=BEFORE - DAY * (key % 3)) for key in range(1, 13)),
    make_order(HOT_ORDER, orderdate=date(1994, 1, 1), remark=EDGE_CASE_TEXT),
    make_order(20, orderdate=CUTOFF),
    make_order(21, orderdate=None),
    make_order(22, custkey=None),
    make_order(23, custkey=999, totalprice=101.0),
    *(make_order(30 + key, custkey=key, totalprice=101.01) for key in range(2, 9)),
    make_order(40, orderdate=date(1970, 1, 1), shippriority=None, orderpriority=None),
    make_order(41, orderdate=date(1995, 1, 1), orderpriority="", totalprice=None),
    make_order(42, orderdate=date(1994, 12, 31), orderpriority="3-normal "),
    make_order(43),
    make_order(44, orderdate=date(1995, 12, 30)),
    make_order(45, orderdate=date(1995, 12, 31), orderpriority="9-NEW"),
]

LINES = [
    *(line(key) for key in (*range(1, 13), 20, 21, 22, 23, *range(32, 39), None, 998)),
    *(
        line(
            HOT_ORDER,
            10.25 + n,
            date(1994, 11, 1) + 3 * n * DAY,
            linenumber=n,
            discount=0.07,
        )
        for n in range(150)
    ),
    *[line(HOT_ORDER, 0.1, discount=0.95, tax=0.07, remark=EDGE_CASE_TEXT)] * 40,
    line(1, 500.0, CUTOFF),
    line(1, 500.0, None),
    line(2, 900.0),
    line(2, -950.0, receiptdate=date(1995, 10, 1)),
    line(32, 700.0, receiptdate=date(1995, 8, 1)),
    line(37, None, date(1995, 6, 1)),
    line(40, 300.5, discount=0.01, receiptdate=None),
    line(40, 50.0, date(2099, 12, 31), discount=-0.05),
    line(40, 5.0, date(1970, 1, 1), discount=5.0, returnflag=None),
    line(41, None),
    line(41, discount=None, returnflag="R"),
    line(42, discount=None, returnflag=None, linenumber=None),
    line(42, 0.0, discount=0.1, linenumber=None),
    line(44, shipdate=date(1996, 1, 5)),
    line(45, shipdate=date(1996, 1, 5), quantity=None, shipmode="UNSEEN"),
]

CHANGES = [
    # A newer update, its exact duplicate, and an older update that arrives out of order.
    *[change(1, "U", 1, utc(1996, 1, 20), orderpriority=None, shippriority=2)] * 2,
    change(30, "U", 1, utc(1996, 1, 10), utc(1996, 3, 5), orderpriority="1-RUSH"),
    # A delete that a late-arriving update must not undo, and a delete followed by a reinsert.
    change(2, "D", 3, utc(1996, 1, 15), remark="a delete should carry no values"),
    change(20, "U", 3, utc(1996, 1, 14), utc(1996, 2, 1)),
    change(3, "D", 4, utc(1996, 1, 15)),
    change(21, "I", 4, utc(1996, 2, 15), orderdate=date(1994, 6, 1)),
    # Equal event times, with change_id as the tiebreaker.
    change(22, "U", 5, utc(1996, 2, 2), shippriority=1),
    change(31, "U", 5, utc(1996, 2, 2), utc(1996, 3, 1), shippriority=None),
    # Moves into and out of the market segment, a no-op update, and orders missing from the source.
    change(4, "U", 37, utc(1996, 1, 31, 23, 59, 59), orderdate=date(1994, 2, 2)),
    change(23, "U", 40, utc(1996, 2, 20), custkey=7),
    change(5, "U", 6, utc(1996, 1, 2)),
    change(6, "D", 777, utc(1996, 1, 2)),
    change(7, "I", 998, utc(1996, 1, 3), orderdate=date(1994, 3, 3)),
    change(32, "D", 998, utc(1996, 3, 3)),
    *(change(n, "U", 555, utc(1996, 1, n)) for n in (8, 9)),
    *(
        change(
            100 + n,
            "UUD"[n % 3],
            HOT_ORDER,
            utc(1996, 1, 1) + n // 2 * DAY,
            clerk=f"desk-{n}",
        )
        for n in range(151)
    ),
]

RAW_LINES = [
    "orderkey|custkey|orderstatus|totalprice|orderdate|orderpriority|clerk|shippriority|remark",
    *["1|2|F|-3.50|1995-01-31|1-RUSH| desk |0|NULL"] * 2,
    "007||||||||",
    "999999999999999999|1|F|123456789012345.678901|0001-01-01|p|c|999999999|"
    + "y" * 11_000,
    "1|2|F|3|1582-10-10|p|c|0|a day that only the proleptic calendar has",
    "1|2|F|3|1996-02-29|p|c|0|leap day\r",
    None,
    "",
    " ",
    "orderkey|custkey",
    "1;2;F;3;1995-01-01;p;c;0;r",
    "1|2|F|3|1995-01-01|p|c|0|r|",
    "||||||||",
    *(
        f"{key}|2|F|3|1995-01-01|p|c|0|r"
        for key in (" 1", "1\n", "-1", "+1", "１２３", "1" * 19)
    ),
    *(
        f"1|2|F|{price}|1995-01-01|p|c|0|r"
        for price in ("3.", ".5", "1e3", "NaN", "1" * 16)
    ),
    *(
        f"1|2|F|3|{day}|p|c|0|r"
        for day in ("1995-02-29", "0000-01-01", "1995-1-1", "1995-13-01")
    ),
    "1|2|F|3|1995-01-01|p|c|1234567890|r",
]
LANDED_LINES = [
    {
        "file_name": file_name,
        "line_no": line_no,
        "landed_at": utc(1996, 1, 1),
        "raw_line": raw_line,
    }
    for file_name, raw_lines in {"a.psv": RAW_LINES, "b.psv": RAW_LINES[:3]}.items()
    for line_no, raw_line in enumerate(raw_lines, 1)
]

STATEMENTS = [
    *[make_statement("load-ZSTD", "CREATE TABLE bronze.tpch.customer AS SELECT 1")] * 3,
    *(
        make_statement("load-ZSTD", "CREATE TABLE bronze.tpch.orders", seconds=s)
        for s in (2, 2.001)
    ),
    *(
        make_statement(
            "load-ZSTD", "CREATE TABLE bronze.tpch.lineitem", seconds=seconds
        )
        for seconds in (0, 9, 9, -1)
    ),
    make_statement(
        "load-GZIP", "CREATE TABLE bronze.tpch.orders AS FROM bronze.tpch.customer"
    ),
    make_statement(
        "load-GZIP", "CREATE TABLE silver.tpch.x", seconds=None, state="RUNNING"
    ),
    make_statement("load-GZIP", "CREATE TABLE bronze.tpch.ordersé"),
    *(
        make_statement("load-GZIP", text)
        for text in (" CREATE TABLE x", "create table x", None)
    ),
    *(
        make_statement(tag, "CREATE TABLE x")
        for tag in ("load-gzip", "load_GZIP", "load-GZIP\n", None)
    ),
    # Queries with identical, adjacent, nested and disjoint execution intervals.
    *(make_statement("q3-ZSTD-cold", at=100, seconds=10) for _ in range(2)),
    make_statement("q3-ZSTD-warm1", at=110, seconds=5),
    make_statement("q3-ZSTD-warm2", at=102, seconds=1, state="FAILED"),
    make_statement("q3-ZSTD-colder", at=200),
    make_statement("q3-NONE-warm3", at=105, seconds=0),
    *(make_statement(tag, at=109) for tag in ("q3-LZ4-cold", "q3_ZSTD_cold", "", "-")),
    *(make_statement("dashboard", at=100, seconds=1 + n / 10) for n in range(60)),
    # Gaps of exactly 30 minutes, and of 30 minutes plus one millisecond.
    make_statement("refresh-a", "CREATE TABLE bronze.a.t", at=0),
    make_statement(
        "refresh-a", "CREATE TABLE silver.a.t AS FROM bronze.a.t", at=1800, seconds=2.5
    ),
    make_statement(
        "refresh-a", "CREATE TABLE gold.a.t AS FROM bronze.z.z", at=3600, state="FAILED"
    ),
    make_statement("refresh-a", None, at=5400.001, seconds=None, state="QUEUED"),
    make_statement("refresh-b", "CREATE TABLE gold.b.t", at=4500, seconds=-3),
    # A lineage chain with a shortcut edge and a cycle, and statements that add no edges.
    *(
        make_statement("shell", f"INSERT INTO gold.c.t{n + 1} FROM gold.c.t{n}")
        for n in range(9)
    ),
    make_statement(
        "shell", "  Merge Into GOLD.C.T6 USING gold.c.t2 -- 'gold.c.t6' égold.c.t7"
    ),
    make_statement("shell", "\ninsert into gold.c.t0 from gold.c.t9"),
    make_statement(
        "shell", "insert into gold.c.t0 from xgold.c.t9, _gold.c.t8, gold.c"
    ),
    make_statement("shell", "create table nowhere"),
    # References to old column names, and similar identifiers that must not match.
    *[
        make_statement(
            "notebook", "SELECT Old_Key FROM silver.n.order_lines", state="FAILED"
        )
    ]
    * 2,
    make_statement(
        None,
        "select silver.n.order_lines.old_key from SILVER.N.ORDER_LINES",
        at=19 * 86400,
    ),
    make_statement(
        "notebook",
        "SELECT old_key2, x_old_key FROM silver.n.order_lines",
        at=20 * 86400,
    ),
    make_statement(
        "unseen-tag", "SELECT old_key FROM silver.n.order_lines_2", at=21 * 86400
    ),
    make_statement(None, None, at=22 * 86400),
]

CATALOG_TABLES = [
    make_catalog_table(1, "bronze.n.orders"),
    make_catalog_table(2, "silver.n.order_lines", schema_no=5),
    make_catalog_table(3, "gold.n.q3_shipping_priority", schema_no=1),
    make_catalog_table(4, "silver.n.building_orders"),
    make_catalog_table(5, "bronze.N.customer", schema_no=9),
    make_catalog_table(6, "gold.alone.q3_shipping_priority"),
    make_catalog_table(7, "silver.n.lineitem"),
]

CATALOG_COLUMNS = [
    *make_schema_version(1, 0, (1, "a", "bigint")),
    *make_schema_version(
        2,
        1,
        (1, "Old_Key", "integer"),
        (2, "x", "date"),
        (3, "y", "date"),
        (4, "z", "date"),
    ),
    *make_schema_version(
        2, 2, (1, "key", "bigint"), (3, "x", "date"), (2, "y", "date")
    ),
    *make_schema_version(
        2, 5, (5, "z", "date"), (1, "Key", "bigint"), (3, "x", "date"), (2, "y", "date")
    ),
    *make_schema_version(2, 6, (1, "future", "bigint")),
    *make_schema_version(3, 0, (1, "unused", "double"), (2, "dropped", "double")),
    *make_schema_version(3, 1, (1, "revenue", "double")),
    *make_schema_version(99, 0, (1, "unlisted", "double")),
    *(
        row
        for n in range(60)
        for row in make_schema_version(7, 2 * n, (1, f"name_{n // 2}", "date"))
    ),
]

SNAPSHOTS = [
    # A long chain with descending IDs, out-of-order commit times and a long branch at its midpoint.
    *(
        make_snapshot(
            1,
            2**55 - n,
            2**55 - n + 1,
            utc(2025, 1, 1) + (n + 5 * (n % 2)) * DAY,
            100 + n,
        )
        for n in range(80)
    ),
    *(
        make_snapshot(
            1, 500 + n, 499 + n if n else 2**55 - 40, utc(2025, 3, 1) + n * DAY, 69
        )
        for n in range(30)
    ),
    # Deleting exactly half is not a mass delete. Main was rolled back from 23 to 22, then advanced to 24.
    make_snapshot(2, 0, None, utc(2025, 2, 1)),
    make_snapshot(2, 22, 0, utc(2025, 2, 1), 50, "delete"),
    make_snapshot(2, 23, 22, utc(2025, 3, 22), 24, "delete"),
    make_snapshot(2, 24, 22, utc(2025, 3, 23), 0, "overwrite"),
    make_snapshot(2, 25, 23, utc(2025, 3, 21), None),
    # A cross-table parent, a cross-table main ref, a missing main ref, and a table not in the catalog.
    make_snapshot(3, 31, 24, utc(2025, 5, 1), 1),
    make_snapshot(3, 32, 22, utc(2025, 1, 1), 1),
    make_snapshot(4, 41, None, utc(2025, 1, 1)),
    make_snapshot(5, 51, None, utc(2025, 6, 1)),
    make_snapshot(5, 52, 51, utc(2025, 6, 1), 1),
    make_snapshot(99, 991, None, utc(2025, 1, 1)),
]
REFS = [
    make_ref(1, 2**55 - 77),
    make_ref(2, 24),
    make_ref(2, 25, "audit"),
    make_ref(2, 25, "Main"),
    make_ref(3, 31),
    make_ref(4, 32),
    make_ref(5, 52, "Main"),
    make_ref(99, 991),
]

CODEC_PROPERTY = "write.parquet.compression-codec"
PROPERTIES = make_records(
    "table_id prop_key prop_value",
    (1, CODEC_PROPERTY, "ZSTD"),
    (1, "write.format.default", "PARQUET"),
    (2, CODEC_PROPERTY, "zstd "),
    (3, CODEC_PROPERTY, None),
    (4, CODEC_PROPERTY.upper(), "gzip"),
    (5, CODEC_PROPERTY, "zstd"),
    (99, CODEC_PROPERTY, "zstd"),
)
FILES = make_records(
    "file_path table_id content_code record_count file_size_in_bytes",
    ("an eighth of a mebibyte", 1, 0, 10, 131072),
    ("positions", 1, 1, 12, 50),
    ("keys", 1, 2, 3, 60),
    ("just small", 2, 0, 5, 33554431),
    ("not small", 2, 0, 5, 33554432),
    ("large", 2, 0, 2**33, 2**32 + 2**26 + 1),
    ("empty", 3, 0, 0, 600),
    ("empty too", 3, 0, 0, 600),
    ("only deletes", 4, 1, 7, 70),
    ("unlisted", 99, 0, 1, 1),
)

_NOON = datetime(1995, 3, 15, 12)
PREFIXED_ORDERS = make_records(
    "o_orderkey o_custkey o_orderdate",
    *((key, 1, _NOON - DAY) for key in (1, 2, 3)),
    (4, 1, _NOON),
    (5, None, None),
)
PREFIXED_LINES = make_records(
    "l_orderkey l_extendedprice l_discount l_shipdate",
    (1, 0.0625, 0.5, _NOON + DAY),
    (1, 77.0, 0.0, _NOON),
    (1, float("nan"), 0.0, _NOON + DAY),
    (2, -0.0625, 0.5, _NOON + DAY),
    (3, float("inf"), 0.0, _NOON + DAY),
    (4, 5.0, 0.0, _NOON + DAY),
)

TABLES = {
    "src_customer": CUSTOMERS,
    "src_orders": ORDERS,
    "src_lineitem": LINES,
    "order_changes": CHANGES,
    "landed_orders": LANDED_LINES,
    "run_log": STATEMENTS,
    "lake_tables": CATALOG_TABLES,
    "lake_columns": CATALOG_COLUMNS,
    "lake_snapshots": SNAPSHOTS,
    "lake_refs": REFS,
    "lake_properties": PROPERTIES,
    "lake_files": FILES,
    "customer": make_records("c_custkey c_mktsegment", (1, "BUILDING"), (2, None)),
    "orders": PREFIXED_ORDERS,
    "lineitem": PREFIXED_LINES,
}
