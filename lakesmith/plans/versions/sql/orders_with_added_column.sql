-- The Silver orders, of which only the later ones were loaded with a priority.
WITH segment_orders AS (
    SELECT * FROM src_orders JOIN (SELECT custkey, mktsegment FROM src_customer) USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
)
SELECT orderkey, custkey, mktsegment, orderdate, shippriority,
    CASE WHEN orderdate >= DATE '1995-01-01' THEN orderpriority END AS orderpriority
FROM segment_orders
