-- The lines of the segment's orders that ship after the cutoff.
WITH segment_orders AS (
    SELECT * FROM src_orders JOIN (SELECT custkey, mktsegment FROM src_customer) USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
)
SELECT orderkey, linenumber, orderdate, shippriority, shipdate, extendedprice, discount,
    extendedprice * (1 - discount) AS line_revenue
FROM src_lineitem JOIN segment_orders USING (orderkey)
WHERE shipdate > DATE '1995-03-15'
