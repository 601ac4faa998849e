-- Statements, failures and durations per UTC hour and tag family.
WITH statements AS (
    SELECT DISTINCT *, (epoch_us(ended) - epoch_us(started)) // 1000 AS ms FROM run_log
), judged AS (
    SELECT *, CASE WHEN run_state = 'FINISHED' AND ms >= 0 THEN ms END AS good_ms FROM statements
)
SELECT to_timestamp(floor(epoch_us(created) / 3600000000) * 3600) AS hour_start,
    string_split(source_tag, '-')[1] AS tag_family,
    count(*) AS statements, count(*) FILTER (run_state = 'FAILED') AS failed,
    count(good_ms) AS timed, sum(good_ms) / 1000 AS total_sec, max(good_ms) / 1000 AS max_sec
FROM judged GROUP BY ALL
