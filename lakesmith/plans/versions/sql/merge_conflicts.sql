-- The orders that several delivered updates match.
SELECT orderkey, count(*) AS source_rows, count(DISTINCT change_id) AS changes,
    count(DISTINCT orderpriority) + bool_or(orderpriority IS NULL)::BIGINT AS priorities
FROM order_changes SEMI JOIN src_orders USING (orderkey)
WHERE op = 'U'
GROUP BY orderkey HAVING count(*) > 1
