-- The commits that lost over half their table's rows.
WITH RECURSIVE current_line AS (
    SELECT table_id, snapshot_id, parent_id, 0::BIGINT AS steps_back
    FROM lake_snapshots JOIN lake_refs USING (table_id, snapshot_id) WHERE ref_name = 'main'
    UNION ALL
    SELECT parent.table_id, parent.snapshot_id, parent.parent_id, steps_back + 1
    FROM current_line child JOIN lake_snapshots parent
        ON parent.table_id = child.table_id AND parent.snapshot_id = child.parent_id
)
SELECT s.table_id, s.snapshot_id, s.operation, s.committed_at, p.snapshot_id AS rollback_to,
    p.total_records AS rows_before, s.total_records AS rows_after,
    s.snapshot_id IN (SELECT snapshot_id FROM current_line) AS still_current
FROM lake_snapshots s
JOIN lake_snapshots p ON p.table_id = s.table_id AND p.snapshot_id = s.parent_id
WHERE 2 * s.total_records::HUGEINT < p.total_records
