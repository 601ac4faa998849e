-- The table creations of the trial loads.
WITH statements AS (
    SELECT DISTINCT *, (epoch_us(ended) - epoch_us(started)) // 1000 AS ms FROM run_log
)
SELECT query_id, source_tag AS source,
    nullif(regexp_extract(query_text, 'bronze\.tpch\.(\w+)', 1), '') AS tbl,
    ms / 1000 AS write_sec, created
FROM statements
WHERE source_tag IN ('load-GZIP', 'load-SNAPPY', 'load-NONE', 'load-ZSTD')
    AND starts_with(query_text, 'CREATE TABLE')
