-- The six built tables as a catalog lists them, apart from files and sizes.
WITH segment_orders AS (
    SELECT orderkey FROM src_orders JOIN src_customer USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
), unshipped AS (
    SELECT orderkey FROM src_lineitem JOIN segment_orders USING (orderkey)
    WHERE shipdate > DATE '1995-03-15'
), built (tbl, rows_cnt) AS (
    VALUES ('bronze.tpch.customer', (SELECT count(*) FROM src_customer)),
        ('bronze.tpch.orders', (SELECT count(*) FROM src_orders)),
        ('bronze.tpch.lineitem', (SELECT count(*) FROM src_lineitem)),
        ('silver.tpch.building_orders', (SELECT count(*) FROM segment_orders)),
        ('silver.tpch.order_lines', (SELECT count(*) FROM unshipped)),
        ('gold.tpch.q3_shipping_priority',
            (SELECT least(count(DISTINCT orderkey), 10) FROM unshipped))
)
SELECT row_number() OVER (ORDER BY tbl) AS table_id, tbl, rows_cnt FROM built
