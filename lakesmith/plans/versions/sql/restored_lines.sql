-- The Silver lines after a restore, each with how it got there.
WITH segment_orders AS (
    SELECT * FROM src_orders JOIN (SELECT custkey, mktsegment FROM src_customer) USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
)
SELECT orderkey, linenumber, orderdate, shippriority, shipdate, extendedprice, discount,
    extendedprice * (1 - discount) AS line_revenue,
    CASE WHEN (receiptdate < DATE '1995-06-01') IS NOT TRUE THEN 'appended'
        WHEN orderdate < DATE '1995-01-01' THEN 'kept' ELSE 'restored' END AS origin
FROM src_lineitem JOIN segment_orders USING (orderkey)
WHERE shipdate > DATE '1995-03-15'
