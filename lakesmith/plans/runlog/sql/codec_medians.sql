-- Median load, cold and warm times per codec.
WITH statements AS (
    SELECT DISTINCT *, (epoch_us(ended) - epoch_us(started)) // 1000 AS ms FROM run_log
), timed AS (
    FROM statements WHERE run_state = 'FINISHED' AND ms >= 0
), codecs AS (
    SELECT unnest(['GZIP', 'SNAPPY', 'NONE', 'ZSTD']) AS codec
), table_loads AS (
    SELECT codec, regexp_extract(query_text, 'bronze\.tpch\.(\w+)', 1) AS tbl,
        count(*) AS runs, median(ms) AS middle
    FROM codecs JOIN timed ON source_tag = 'load-' || codec
    WHERE starts_with(query_text, 'CREATE TABLE') AND tbl IN ('customer', 'orders', 'lineitem')
    GROUP BY codec, tbl
), loading AS (
    SELECT codec, sum(runs)::BIGINT AS runs, if(count(*) = 3, sum(middle), NULL) AS middle
    FROM table_loads GROUP BY codec
), cold AS (
    SELECT codec, count(*) AS runs, median(ms) AS middle
    FROM codecs JOIN timed ON source_tag = 'q3-' || codec || '-cold' GROUP BY codec
), warm AS (
    SELECT codec, count(*) AS runs, median(ms) AS middle, min(ms) AS low, max(ms) AS high
    FROM codecs JOIN timed ON starts_with(source_tag, 'q3-' || codec || '-warm') GROUP BY codec
)
SELECT codec, coalesce(loading.runs, 0) AS loads, loading.middle / 1000 AS write_sec,
    coalesce(cold.runs, 0) AS cold_runs, cold.middle / 1000 AS cold_sec,
    coalesce(warm.runs, 0) AS warm_runs, warm.middle / 1000 AS warm_sec,
    low / 1000 AS warm_min_sec, high / 1000 AS warm_max_sec
FROM codecs
LEFT JOIN loading USING (codec) LEFT JOIN cold USING (codec) LEFT JOIN warm USING (codec)
