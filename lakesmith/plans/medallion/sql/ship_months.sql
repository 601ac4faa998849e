-- The monthly partitions of the lines, apart from their numbers of files.
WITH priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
)
SELECT strftime(shipdate, '%Y-%m') AS ship_month, count(*) AS rows_cnt,
    min(shipdate) AS first_shipdate, max(shipdate) AS last_shipdate, sum(amount)::DOUBLE AS revenue
FROM priced_lines GROUP BY ALL
