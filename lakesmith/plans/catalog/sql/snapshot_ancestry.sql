-- Every snapshot, and its place on its table's current line.
WITH RECURSIVE current_line AS (
    SELECT table_id, snapshot_id, parent_id, 0::BIGINT AS steps_back
    FROM lake_snapshots JOIN lake_refs USING (table_id, snapshot_id) WHERE ref_name = 'main'
    UNION ALL
    SELECT parent.table_id, parent.snapshot_id, parent.parent_id, steps_back + 1
    FROM current_line child JOIN lake_snapshots parent
        ON parent.table_id = child.table_id AND parent.snapshot_id = child.parent_id
)
SELECT table_id, snapshot_id, s.parent_id, operation, committed_at AS made_current_at,
    steps_back IS NOT NULL AS is_current_ancestor, steps_back
FROM lake_snapshots s LEFT JOIN current_line USING (table_id, snapshot_id)
