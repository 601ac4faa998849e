-- The lines before and after a compaction, apart from files and bytes.
WITH priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
), whole AS (
    SELECT count(*) AS rows_cnt, sum(amount)::DOUBLE AS revenue FROM priced_lines
)
SELECT 'before' AS stage, 4::BIGINT AS snapshots, * FROM whole
UNION ALL SELECT 'after', 5, * FROM whole
