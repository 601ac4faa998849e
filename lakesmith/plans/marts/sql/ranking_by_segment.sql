-- Each segment's ten orders with the highest unshipped revenue.
WITH priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
), totals AS (
    SELECT mktsegment, orderkey, orderdate, shippriority, sum(amount) AS total
    FROM priced_lines JOIN src_orders USING (orderkey) JOIN src_customer USING (custkey)
    WHERE mktsegment IS NOT NULL AND orderdate < DATE '1995-03-15' AND shipdate > DATE '1995-03-15'
    GROUP BY ALL
)
SELECT mktsegment,
    row_number() OVER (
        PARTITION BY mktsegment ORDER BY total DESC NULLS LAST, orderdate, orderkey
    )::INTEGER AS rank_no,
    orderkey, total::DOUBLE AS revenue, orderdate, shippriority
FROM totals QUALIFY rank_no <= 10
