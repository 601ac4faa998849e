-- The ranking over tables whose columns have prefixes.
WITH priced_lines AS (
    SELECT *, l_extendedprice * (1 - l_discount) AS amount FROM lineitem
), ranking AS (
    SELECT o_orderkey AS orderkey, o_orderdate::DATE AS orderdate, 0 AS shippriority,
        sum(CASE WHEN isfinite(amount) THEN round(amount, 4)::DECIMAL(28, 4) END) AS revenue
    FROM priced_lines JOIN orders ON o_orderkey = l_orderkey
    WHERE o_custkey IN (SELECT c_custkey FROM customer WHERE c_mktsegment = 'BUILDING')
        AND o_orderdate::DATE < DATE '1995-03-15' AND l_shipdate::DATE > DATE '1995-03-15'
    GROUP BY ALL ORDER BY revenue DESC NULLS LAST, orderdate, orderkey LIMIT 10
)
SELECT orderkey, revenue::DOUBLE AS revenue, orderdate, shippriority FROM ranking
