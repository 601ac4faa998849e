-- The columns of every table's current schema.
WITH named_tables AS (
    SELECT *, layer || '.' || schema_name || '.' || table_name AS tbl FROM lake_tables
)
SELECT table_id, tbl, field_no, column_pos, column_name, data_type
FROM named_tables JOIN lake_columns USING (table_id, schema_no)
