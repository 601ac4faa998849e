-- The ranking on the 15th of each month of 1995.
WITH priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
), cutoffs AS (
    SELECT make_date(1995, range, 15) AS cutoff FROM range(1, 13)
), totals AS (
    SELECT cutoff, orderkey, orderdate, shippriority, sum(amount) AS total
    FROM priced_lines JOIN src_orders USING (orderkey) JOIN src_customer USING (custkey)
    JOIN cutoffs ON orderdate < cutoff AND cutoff < shipdate
    WHERE mktsegment = 'BUILDING'
    GROUP BY ALL
)
SELECT cutoff,
    row_number() OVER (
        PARTITION BY cutoff ORDER BY total DESC NULLS LAST, orderdate, orderkey
    )::INTEGER AS rank_no,
    orderkey, total::DOUBLE AS revenue, orderdate, shippriority
FROM totals QUALIFY rank_no <= 10
