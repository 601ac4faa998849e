-- The Silver orders with the priorities of their latest updates.
WITH segment_orders AS (
    SELECT * FROM src_orders JOIN (SELECT custkey, mktsegment FROM src_customer) USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
), updates AS (
    SELECT * FROM order_changes WHERE op = 'U'
    QUALIFY row_number() OVER (PARTITION BY orderkey ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT o.orderkey, o.custkey, o.mktsegment, o.orderdate,
    if(u.orderkey IS NULL, o.shippriority, u.shippriority) AS shippriority,
    if(u.orderkey IS NULL, o.orderpriority, u.orderpriority) AS orderpriority,
    u.orderkey IS NOT NULL AS matched
FROM segment_orders o LEFT JOIN updates u ON u.orderkey = o.orderkey
