-- Every state of every order, with the time span in which it held.
WITH events AS (
    SELECT *, 'I' AS op FROM src_orders
    UNION ALL BY NAME
    SELECT DISTINCT * FROM order_changes
), spans AS (
    SELECT *, lead(changed_at) OVER in_turn AS valid_to, lead(op) OVER in_turn AS next_op
    FROM events
    WINDOW in_turn AS (PARTITION BY orderkey ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT orderkey,
    row_number() OVER (PARTITION BY orderkey ORDER BY changed_at NULLS FIRST, change_id)::INTEGER
        AS version_no,
    custkey, orderstatus, totalprice, orderdate, orderpriority, clerk, shippriority, remark,
    changed_at AS valid_from, valid_to, next_op IS NULL AS is_current
FROM spans WHERE op <> 'D'
