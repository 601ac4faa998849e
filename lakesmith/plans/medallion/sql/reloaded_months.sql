-- The monthly partitions before and after the late lines are taken in.
WITH priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
)
SELECT strftime(shipdate, '%Y-%m') AS ship_month,
    count(*) FILTER (receiptdate < DATE '1995-07-01') AS rows_before, count(*) AS rows_after,
    rows_after > rows_before AS reloaded, sum(amount)::DOUBLE AS revenue
FROM priced_lines GROUP BY ship_month
