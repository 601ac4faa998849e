-- Each table's snapshot at the start of February, March and April 2025.
WITH RECURSIVE current_line AS (
    SELECT table_id, snapshot_id, parent_id, 0::BIGINT AS steps_back
    FROM lake_snapshots JOIN lake_refs USING (table_id, snapshot_id) WHERE ref_name = 'main'
    UNION ALL
    SELECT parent.table_id, parent.snapshot_id, parent.parent_id, steps_back + 1
    FROM current_line child JOIN lake_snapshots parent
        ON parent.table_id = child.table_id AND parent.snapshot_id = child.parent_id
), wanted AS (
    SELECT table_id, unnest(
        ['2025-02-01 00:00:00+00', '2025-03-01 00:00:00+00', '2025-04-01 00:00:00+00']
    )::TIMESTAMPTZ AS as_of
    FROM lake_tables
), on_line AS (
    SELECT s.*, steps_back FROM lake_snapshots s JOIN current_line USING (snapshot_id)
)
SELECT w.table_id, as_of, snapshot_id, committed_at, schema_no, total_records
FROM wanted w LEFT JOIN on_line s ON s.table_id = w.table_id AND committed_at <= as_of
QUALIFY row_number() OVER (PARTITION BY w.table_id, as_of ORDER BY steps_back) = 1
