-- Control totals of the Silver lines around a mistaken delete and its rollback.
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
), whole AS (
    SELECT count(*) AS rows_cnt, round(sum(amount), 2)::DOUBLE AS revenue FROM unshipped
)
SELECT 'before' AS stage, *, 1::BIGINT AS snapshots FROM whole
UNION ALL
SELECT 'after_delete', count(*), round(sum(amount), 2)::DOUBLE, 2
FROM unshipped WHERE orderdate < DATE '1995-01-01'
UNION ALL SELECT 'old_version', *, 2 FROM whole
UNION ALL SELECT 'after_rollback', *, 2 FROM whole
