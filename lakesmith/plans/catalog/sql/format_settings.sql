-- The file format and codec that each table is set to write.
WITH named_tables AS (
    SELECT *, layer || '.' || schema_name || '.' || table_name AS tbl FROM lake_tables
)
SELECT table_id, tbl, prop_key AS key, prop_value AS value
FROM named_tables JOIN lake_properties USING (table_id)
WHERE prop_key IN ('write.format.default', 'write.parquet.compression-codec')
