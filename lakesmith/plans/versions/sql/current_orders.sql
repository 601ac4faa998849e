-- The orders after all changes.
WITH last_changes AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY orderkey ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT orderkey, custkey, orderstatus, totalprice, orderdate, orderpriority, clerk,
    shippriority, remark, change_id
FROM last_changes WHERE op <> 'D'
UNION ALL
SELECT *, NULL FROM src_orders ANTI JOIN last_changes USING (orderkey)
