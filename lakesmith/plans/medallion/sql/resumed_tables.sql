-- The six tables after a refresh that took two attempts.
WITH segment_orders AS (
    SELECT * FROM src_orders JOIN (SELECT custkey, mktsegment FROM src_customer) USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
), priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
), unshipped AS (
    SELECT priced_lines.*, custkey, orderdate, shippriority
    FROM priced_lines JOIN segment_orders USING (orderkey)
    WHERE shipdate > DATE '1995-03-15'
), ranking AS (
    SELECT orderkey, sum(amount) AS revenue, orderdate, shippriority
    FROM unshipped
    GROUP BY ALL ORDER BY revenue DESC NULLS LAST, orderdate, orderkey LIMIT 10
), built (tbl, committed_by, rows_cnt) AS (
    VALUES ('bronze.customer', 1, (SELECT count(*) FROM src_customer)),
        ('bronze.orders', 1, (SELECT count(*) FROM src_orders)),
        ('bronze.lineitem', 1, (SELECT count(*) FROM src_lineitem)),
        ('silver.building_orders', 1, (SELECT count(*) FROM segment_orders)),
        ('silver.order_lines', 2, (SELECT count(*) FROM unshipped)),
        ('gold.q3_shipping_priority', 2, (SELECT count(*) FROM ranking))
)
SELECT tbl, committed_by, 1::BIGINT AS snapshots, rows_cnt FROM built
