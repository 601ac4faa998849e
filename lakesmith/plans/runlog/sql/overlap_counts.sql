-- The other statements that ran during each timed query.
WITH statements AS (
    SELECT DISTINCT *, (epoch_us(ended) - epoch_us(started)) // 1000 AS ms FROM run_log
), timed AS (
    SELECT query_id, source_tag, started, ended, ms FROM statements WHERE ended > started
)
SELECT q.query_id, q.source_tag AS source, q.ms / 1000 AS exec_sec,
    count(*) FILTER (o.query_id <> q.query_id) AS overlapping,
    count(*) FILTER (o.query_id <> q.query_id AND o.started <= q.started) AS running_at_start
FROM timed q JOIN timed o ON o.started < q.ended AND o.ended > q.started
WHERE starts_with(q.source_tag, 'q3-')
GROUP BY ALL
