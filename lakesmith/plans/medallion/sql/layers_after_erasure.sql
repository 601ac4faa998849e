-- The six tables before and after the customers in debt are deleted.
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
), gone_customers AS (
    SELECT custkey FROM src_customer WHERE acctbal < 0
), gone_orders AS (
    SELECT orderkey FROM src_orders JOIN gone_customers USING (custkey)
), new_ranking AS (
    SELECT orderkey, sum(amount) AS revenue, orderdate, shippriority
    FROM unshipped ANTI JOIN gone_orders USING (orderkey)
    GROUP BY ALL ORDER BY revenue DESC NULLS LAST, orderdate, orderkey LIMIT 10
)
SELECT 'bronze.customer' AS tbl, (SELECT count(*) FROM src_customer) AS rows_before,
    count(*) AS rows_after, NULL::DOUBLE AS revenue_after
FROM src_customer ANTI JOIN gone_customers USING (custkey)
UNION ALL
SELECT 'bronze.orders', (SELECT count(*) FROM src_orders), count(*), NULL
FROM src_orders ANTI JOIN gone_orders USING (orderkey)
UNION ALL
SELECT 'bronze.lineitem', (SELECT count(*) FROM src_lineitem), count(*), sum(amount)::DOUBLE
FROM priced_lines ANTI JOIN gone_orders USING (orderkey)
UNION ALL
SELECT 'silver.building_orders', (SELECT count(*) FROM segment_orders), count(*), NULL
FROM segment_orders ANTI JOIN gone_orders USING (orderkey)
UNION ALL
SELECT 'silver.order_lines', (SELECT count(*) FROM unshipped), count(*), sum(amount)::DOUBLE
FROM unshipped ANTI JOIN gone_orders USING (orderkey)
UNION ALL
SELECT 'gold.q3_shipping_priority', (SELECT count(*) FROM ranking), count(*), sum(revenue)::DOUBLE
FROM new_ranking
