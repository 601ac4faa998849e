-- The Silver lines' three snapshots, apart from their commit times.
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
)
SELECT 1 AS snapshot_no, NULL::INTEGER AS parent_no, 'append' AS operation,
    true AS is_current_ancestor, count(*) AS rows_cnt, sum(amount)::DOUBLE AS revenue
FROM unshipped
UNION ALL
SELECT 2, 1, 'delete', false, count(*), sum(amount)::DOUBLE
FROM unshipped WHERE orderdate < DATE '1995-01-01'
UNION ALL
SELECT 3, 1, 'delete', true, count(amount), sum(amount)::DOUBLE FROM unshipped
