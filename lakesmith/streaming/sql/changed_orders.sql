-- The latest state of every order in the change feed.
WITH last_changes AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY orderkey ORDER BY changed_at DESC, change_id DESC) = 1
), counts AS (
    SELECT orderkey, count(DISTINCT change_id) AS changes FROM order_changes GROUP BY orderkey
), live AS (
    FROM last_changes WHERE op <> 'D'
)
SELECT orderkey, live.custkey, live.orderstatus, live.totalprice, live.orderdate,
    live.orderpriority, live.clerk, live.shippriority, live.remark,
    c.op = 'D' AS is_deleted, c.change_id, c.changed_at, changes
FROM last_changes c JOIN counts USING (orderkey) LEFT JOIN live USING (orderkey)
