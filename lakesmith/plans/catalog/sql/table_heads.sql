-- Every table's current snapshot and its numbers of commits.
WITH named_tables AS (
    SELECT *, layer || '.' || schema_name || '.' || table_name AS tbl FROM lake_tables
), heads AS (
    SELECT table_id, snapshot_id, operation, committed_at
    FROM lake_refs LEFT JOIN lake_snapshots USING (table_id, snapshot_id) WHERE ref_name = 'main'
)
SELECT table_id, tbl, h.snapshot_id, h.operation, h.committed_at,
    count(s.snapshot_id) AS snapshots,
    count(*) FILTER (s.operation = 'append') AS appends,
    count(*) FILTER (s.operation = 'overwrite') AS overwrites,
    count(*) FILTER (s.operation = 'delete') AS deletes,
    max(s.committed_at) AS last_commit_at
FROM named_tables LEFT JOIN heads h USING (table_id) LEFT JOIN lake_snapshots s USING (table_id)
GROUP BY ALL
