-- The three snapshots of the Silver orders, each under its own columns.
WITH segment_orders AS (
    SELECT * FROM src_orders JOIN (SELECT custkey, mktsegment FROM src_customer) USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
)
SELECT 1 AS snapshot_no, 'orderkey,custkey,mktsegment,orderdate,shippriority' AS column_names,
    orderkey, orderdate, shippriority AS ship_value, NULL::VARCHAR AS orderpriority
FROM segment_orders
UNION ALL
SELECT 2, 'orderkey,custkey,mktsegment,orderdate,shippriority,orderpriority',
    orderkey, orderdate, shippriority, orderpriority
FROM segment_orders
UNION ALL
SELECT 3, 'orderkey,custkey,mktsegment,orderdate,ship_priority,orderpriority',
    orderkey, orderdate, shippriority, orderpriority
FROM segment_orders WHERE orderdate < DATE '1995-01-01'
