-- The rows that only the source's orders, or only the changed ones, have.
WITH last_changes AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY orderkey ORDER BY changed_at DESC, change_id DESC) = 1
), tracked AS (
    SELECT orderkey, custkey, orderstatus, totalprice, orderdate, orderpriority, clerk,
        shippriority, remark, change_id
    FROM last_changes WHERE op <> 'D'
    UNION ALL
    SELECT *, NULL FROM src_orders ANTI JOIN last_changes USING (orderkey)
), changed AS (
    SELECT * EXCLUDE (change_id) FROM tracked
)
SELECT 'old' AS side,
    if(orderkey IN (SELECT orderkey FROM changed), 'update', 'delete') AS change_kind, *
FROM (FROM src_orders EXCEPT FROM changed)
UNION ALL
SELECT 'new', if(orderkey IN (SELECT orderkey FROM src_orders), 'update', 'insert'), *
FROM (FROM changed EXCEPT FROM src_orders)
