-- Every delimited line with its status, and its values if it is accepted.
WITH fields AS (
    SELECT *, [nullif(text, '') FOR text IN string_split(raw_line, '|')] AS f FROM landed_orders
), judged AS (
    SELECT *, CASE
        WHEN coalesce(raw_line, '') = '' THEN 'blank'
        WHEN len(f) <> 9 THEN 'field_count'
        WHEN f[1] = 'orderkey' THEN 'header'
        WHEN f[1] IS NULL
            OR NOT regexp_full_match(f[1], '[0-9]{1,18}')
            OR NOT regexp_full_match(f[2], '[0-9]{1,18}')
            OR NOT regexp_full_match(f[4], '-?[0-9]{1,15}(\.[0-9]+)?')
            OR NOT regexp_full_match(f[8], '[0-9]{1,9}')
            OR NOT regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR f[5] LIKE '0000%'
            OR (f[5] IS NOT NULL AND try_cast(f[5] AS DATE) IS NULL) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM fields
), accepted AS (
    SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM judged
)
SELECT file_name, line_no, status, v[1]::BIGINT AS orderkey, v[2]::BIGINT AS custkey,
    v[3] AS orderstatus, v[4]::DOUBLE AS totalprice, v[5]::DATE AS orderdate, v[6] AS orderpriority,
    v[7] AS clerk, v[8]::INTEGER AS shippriority, v[9] AS remark
FROM accepted
