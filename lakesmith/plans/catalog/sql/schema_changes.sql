-- The changes from each schema version to the next.
WITH steps AS (
    SELECT *, lag(schema_no) OVER (PARTITION BY table_id ORDER BY schema_no) AS previous_no
    FROM (SELECT DISTINCT table_id, schema_no FROM lake_columns)
    QUALIFY previous_no IS NOT NULL
), older AS (
    SELECT s.table_id, s.schema_no, field_no, column_name AS old_name, data_type AS old_type
    FROM steps s JOIN lake_columns c ON c.table_id = s.table_id AND c.schema_no = s.previous_no
), newer AS (
    SELECT table_id, schema_no, field_no, column_name AS new_name, data_type AS new_type
    FROM steps JOIN lake_columns USING (table_id, schema_no)
), candidates AS (
    SELECT table_id, schema_no, field_no,
        unnest(['add', 'drop', 'rename', 'retype']) AS change_kind,
        old_name, new_name, old_type, new_type
    FROM older FULL JOIN newer USING (table_id, schema_no, field_no)
)
SELECT * FROM candidates
WHERE CASE change_kind
    WHEN 'add' THEN old_name IS NULL
    WHEN 'drop' THEN new_name IS NULL
    WHEN 'rename' THEN old_name <> new_name
    ELSE old_type <> new_type END
