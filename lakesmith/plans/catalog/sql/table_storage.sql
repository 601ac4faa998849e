-- Live rows, data files and size of every table that has a data file.
WITH named_tables AS (
    SELECT *, layer || '.' || schema_name || '.' || table_name AS tbl FROM lake_tables
)
SELECT table_id, tbl,
    sum(CASE content_code WHEN 0 THEN record_count WHEN 1 THEN -record_count END)::BIGINT
        AS rows_cnt,
    count(*) FILTER (content_code = 0) AS files,
    (sum(file_size_in_bytes) FILTER (content_code = 0))::BIGINT AS bytes,
    round(bytes / 1048576, 2) AS size_mb
FROM named_tables JOIN lake_files USING (table_id)
GROUP BY table_id, tbl HAVING files > 0
