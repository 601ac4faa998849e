-- Each refresh tag's statements, grouped wherever they pause for over half an hour.
WITH statements AS (
    SELECT DISTINCT *, (epoch_us(ended) - epoch_us(started)) // 1000 AS ms FROM run_log
), paused AS (
    SELECT *, if(run_state = 'FINISHED' AND ms >= 0, ms, 0) AS good_ms,
        epoch_us(created) - epoch_us(lag(created) OVER (PARTITION BY source_tag ORDER BY created))
            > 1800000000 AS is_break
    FROM statements WHERE starts_with(source_tag, 'refresh-')
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY source_tag ORDER BY created) AS run_no
    FROM paused
)
SELECT source_tag AS source, min(created) AS run_start, max(ended) AS run_end,
    count(*) AS statements, count(*) FILTER (run_state = 'FAILED') AS failed,
    sum(if(starts_with(query_text, 'CREATE TABLE bronze.'), good_ms, 0)) / 1000 AS bronze_sec,
    sum(if(starts_with(query_text, 'CREATE TABLE silver.'), good_ms, 0)) / 1000 AS silver_sec,
    sum(if(starts_with(query_text, 'CREATE TABLE gold.'), good_ms, 0)) / 1000 AS gold_sec
FROM numbered GROUP BY source_tag, run_no
