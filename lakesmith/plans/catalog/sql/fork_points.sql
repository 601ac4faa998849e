-- Where each snapshot off the current line branched from it.
WITH RECURSIVE current_line AS (
    SELECT table_id, snapshot_id, parent_id, 0::BIGINT AS steps_back
    FROM lake_snapshots JOIN lake_refs USING (table_id, snapshot_id) WHERE ref_name = 'main'
    UNION ALL
    SELECT parent.table_id, parent.snapshot_id, parent.parent_id, steps_back + 1
    FROM current_line child JOIN lake_snapshots parent
        ON parent.table_id = child.table_id AND parent.snapshot_id = child.parent_id
), off_line AS (
    FROM lake_snapshots ANTI JOIN current_line USING (snapshot_id)
), climb AS (
    SELECT table_id, snapshot_id, parent_id AS reached, 1::BIGINT AS steps FROM off_line
    UNION ALL
    SELECT c.table_id, c.snapshot_id, o.parent_id, steps + 1
    FROM climb c JOIN off_line o ON o.table_id = c.table_id AND o.snapshot_id = c.reached
), forks AS (
    SELECT c.snapshot_id, reached, steps, s.total_records AS fork_records
    FROM climb c
    JOIN current_line l ON l.table_id = c.table_id AND l.snapshot_id = reached
    JOIN lake_snapshots s ON s.snapshot_id = reached
)
SELECT table_id, snapshot_id, operation, reached AS fork_snapshot_id, steps AS steps_from_fork,
    total_records - fork_records AS records_change
FROM off_line LEFT JOIN forks USING (snapshot_id)
