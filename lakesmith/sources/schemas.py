"""Schemas of the input tables."""

_ORDER_FIELDS = {
    "orderkey": "bigint",
    "custkey": "bigint",
    "orderstatus": "string",
    "totalprice": "double",
    "orderdate": "date",
    "orderpriority": "string",
    "clerk": "string",
    "shippriority": "int",
    "remark": "string",
}
_ORDER = ", ".join(f"{name} {data_type}" for name, data_type in _ORDER_FIELDS.items())

ORDER_COLUMNS = tuple(_ORDER_FIELDS)

SCHEMAS = {
    "src_customer": """
        custkey bigint, custname string, address string, nationkey bigint, phone string,
        acctbal double, mktsegment string, remark string""",
    "src_orders": _ORDER,
    "src_lineitem": """
        orderkey bigint, partkey bigint, suppkey bigint, linenumber int, quantity double,
        extendedprice double, discount double, tax double, returnflag string, linestatus string,
        shipdate date, commitdate date, receiptdate date, shipinstruct string, shipmode string,
        remark string""",
    "order_changes": f"""
        change_id bigint, op string, changed_at timestamp, arrived_at timestamp, {_ORDER}""",
    "landed_orders": "file_name string, line_no int, landed_at timestamp, raw_line string",
    "run_log": """
        query_id string, source_tag string, query_text string, run_state string,
        error_code string, created timestamp, started timestamp, ended timestamp""",
    "lake_tables": """
        table_id bigint, layer string, schema_name string, table_name string, schema_no int,
        created_at timestamp""",
    "lake_columns": """
        table_id bigint, schema_no int, field_no int, column_pos int, column_name string,
        data_type string""",
    "lake_snapshots": """
        snapshot_id bigint, table_id bigint, parent_id bigint, operation string,
        committed_at timestamp, schema_no int, total_records bigint""",
    "lake_refs": "table_id bigint, ref_name string, ref_type string, snapshot_id bigint",
    "lake_properties": "table_id bigint, prop_key string, prop_value string",
    "lake_files": """
        file_path string, table_id bigint, content_code int, record_count bigint,
        file_size_in_bytes bigint""",
}
