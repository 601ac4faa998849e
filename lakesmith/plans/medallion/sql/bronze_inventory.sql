-- The Bronze tables as a reader finds them, apart from times and file sizes.
WITH loaded (tbl, rows_cnt) AS (
    VALUES ('customer', (SELECT count(*) FROM src_customer)),
        ('orders', (SELECT count(*) FROM src_orders)),
        ('lineitem', (SELECT count(*) FROM src_lineitem))
), typed AS (
    SELECT table_name, ordinal_position, column_name || ':' || CASE data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS entry
    FROM information_schema.columns
)
SELECT 'tpch' AS schema_name, tbl,
    string_agg(entry, ',' ORDER BY ordinal_position)
        || ',_source:string,_ingested_at:timestamp_ntz' AS column_list,
    rows_cnt, 1::BIGINT AS snapshots, 'append' AS operation
FROM loaded JOIN typed ON table_name = 'src_' || tbl
GROUP BY tbl, rows_cnt
