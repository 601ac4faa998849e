-- The statements that use each former column name.
WITH named_tables AS (
    SELECT *, layer || '.' || schema_name || '.' || table_name AS tbl FROM lake_tables
), current_columns AS (
    SELECT table_id, schema_no, tbl, field_no, lower(column_name) AS name
    FROM named_tables JOIN lake_columns USING (table_id, schema_no)
), former AS (
    SELECT table_id, lower(tbl) AS tbl, lower(past.column_name) AS former_name
    FROM current_columns now JOIN lake_columns past USING (table_id, field_no)
    WHERE past.schema_no < now.schema_no
    EXCEPT
    SELECT table_id, lower(tbl), name FROM current_columns
), mentions AS (
    SELECT *, unnest(
        regexp_extract_all(lower(query_text), '\b(bronze|silver|gold)\.\w+\.\w+')) AS tbl
    FROM run_log
), uses AS (
    SELECT DISTINCT query_id, source_tag, run_state, created, tbl,
        unnest(regexp_extract_all(lower(query_text), '\w+')) AS former_name
    FROM mentions
)
SELECT table_id, former_name, count(query_id) AS statements,
    count(*) FILTER (run_state = 'FAILED') AS failed, count(DISTINCT source_tag) AS callers,
    max(created) AS last_used
FROM former LEFT JOIN uses USING (tbl, former_name)
GROUP BY table_id, former_name
