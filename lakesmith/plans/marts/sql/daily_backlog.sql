-- What is open in each segment on each day of 1995.
WITH priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
), days AS (
    SELECT DATE '1995-01-01' + range::INTEGER AS backlog_date FROM range(365)
)
SELECT backlog_date, mktsegment, count(DISTINCT orderkey) AS open_orders, count(*) AS open_lines,
    sum(amount)::DOUBLE AS revenue
FROM priced_lines JOIN src_orders USING (orderkey) JOIN src_customer USING (custkey)
JOIN days ON orderdate < backlog_date AND backlog_date < shipdate
WHERE mktsegment IS NOT NULL
GROUP BY ALL
