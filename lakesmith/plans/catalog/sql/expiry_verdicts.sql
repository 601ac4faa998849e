-- Why each snapshot is kept, or that it can be given up.
WITH RECURSIVE current_line AS (
    SELECT table_id, snapshot_id, parent_id, 0::BIGINT AS steps_back
    FROM lake_snapshots JOIN lake_refs USING (table_id, snapshot_id) WHERE ref_name = 'main'
    UNION ALL
    SELECT parent.table_id, parent.snapshot_id, parent.parent_id, steps_back + 1
    FROM current_line child JOIN lake_snapshots parent
        ON parent.table_id = child.table_id AND parent.snapshot_id = child.parent_id
), named AS (
    SELECT DISTINCT table_id, snapshot_id, true AS is_named FROM lake_refs
)
SELECT table_id, snapshot_id, committed_at, CASE
    WHEN is_named THEN 'referenced'
    WHEN steps_back IN (1, 2) THEN 'rollback_point'
    WHEN committed_at >= TIMESTAMPTZ '2025-03-22 00:00:00+00' THEN 'recent'
    ELSE 'expire' END AS verdict
FROM lake_snapshots
LEFT JOIN named USING (table_id, snapshot_id)
LEFT JOIN current_line USING (table_id, snapshot_id)
