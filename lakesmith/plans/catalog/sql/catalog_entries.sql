-- Every layer, namespace and table.
SELECT 'layer' AS kind, layer, NULL AS schema_name, NULL AS table_name, count(*) AS tables_cnt
FROM lake_tables GROUP BY layer
UNION ALL
SELECT 'namespace', layer, schema_name, NULL, count(*) FROM lake_tables GROUP BY layer, schema_name
UNION ALL
SELECT 'table', layer, schema_name, table_name, 1 FROM lake_tables
