-- All unshipped orders of the segment, with the revenue down to each.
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
), totals AS (
    SELECT orderkey, orderdate, shippriority, sum(amount) AS total, count(*) AS lines_cnt
    FROM unshipped GROUP BY ALL
)
SELECT row_number() OVER ranked AS rank_no, orderkey, total::DOUBLE AS revenue, orderdate,
    shippriority, lines_cnt, (sum(total) OVER ranked)::DOUBLE AS running_revenue
FROM totals
WINDOW ranked AS (ORDER BY total DESC NULLS LAST, orderdate, orderkey)
