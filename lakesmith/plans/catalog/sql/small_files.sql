-- Every table's small files and delete files.
WITH named_tables AS (
    SELECT *, layer || '.' || schema_name || '.' || table_name AS tbl FROM lake_tables
)
SELECT table_id, tbl,
    count(*) FILTER (content_code = 0) AS data_files,
    sum(if(content_code = 0, file_size_in_bytes, 0))::BIGINT AS data_bytes,
    count(*) FILTER (content_code = 0 AND file_size_in_bytes < 33554432) AS small_files,
    count(*) FILTER (content_code <> 0) AS delete_files,
    sum(if(content_code <> 0, file_size_in_bytes, 0))::BIGINT AS delete_bytes,
    ceil(data_bytes / 134217728)::BIGINT AS target_files,
    delete_files > 0 OR small_files >= 2 AS needs_compaction
FROM named_tables LEFT JOIN lake_files USING (table_id)
GROUP BY table_id, tbl
