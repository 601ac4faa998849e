-- The query runs of the trials.
WITH statements AS (
    SELECT DISTINCT *, (epoch_us(ended) - epoch_us(started)) // 1000 AS ms FROM run_log
)
SELECT query_id, source_tag AS source, run_state AS state, ms / 1000 AS exec_sec, created
FROM statements WHERE regexp_matches(source_tag, '^q3-(GZIP|SNAPPY|NONE|ZSTD)-')
