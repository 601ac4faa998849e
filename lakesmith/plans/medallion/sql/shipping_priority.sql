-- The ten orders with the highest unshipped revenue.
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
)
SELECT orderkey, revenue::DOUBLE AS revenue, orderdate, shippriority FROM ranking
