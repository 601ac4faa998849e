-- The segment's orders from before the cutoff.
WITH segment_orders AS (
    SELECT * FROM src_orders JOIN (SELECT custkey, mktsegment FROM src_customer) USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
)
SELECT orderkey, custkey, mktsegment, orderdate, shippriority FROM segment_orders
