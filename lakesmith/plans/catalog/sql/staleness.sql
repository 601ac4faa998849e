-- Each Silver and Gold table's time against that of its newest input.
WITH heads AS (
    SELECT table_id, snapshot_id, operation, committed_at
    FROM lake_refs LEFT JOIN lake_snapshots USING (table_id, snapshot_id) WHERE ref_name = 'main'
), timed AS (
    SELECT *, layer || '.' || table_name AS kind FROM lake_tables LEFT JOIN heads USING (table_id)
), recipes (kind, inputs) AS (
    VALUES ('silver.building_orders', ['bronze.customer', 'bronze.orders']),
        ('silver.order_lines',
            ['bronze.customer', 'bronze.orders', 'bronze.lineitem', 'silver.building_orders']),
        ('gold.q3_shipping_priority',
            ['bronze.customer', 'bronze.orders', 'bronze.lineitem', 'silver.building_orders',
                'silver.order_lines'])
), needs AS (
    SELECT timed.*, unnest(inputs) AS input FROM timed JOIN recipes USING (kind)
)
SELECT n.table_id, n.schema_name, n.table_name, n.committed_at AS built_at,
    max(i.committed_at) AS newest_input_at,
    newest_input_at IS NOT NULL AND coalesce(built_at < newest_input_at, true) AS is_stale
FROM needs n LEFT JOIN timed i ON i.schema_name = n.schema_name AND i.kind = n.input
GROUP BY n.table_id, n.schema_name, n.table_name, n.committed_at
