-- The space that each codec's tables take in each layer.
WITH codecs AS (
    SELECT table_id, lower(prop_value) AS codec
    FROM lake_properties WHERE prop_key = 'write.parquet.compression-codec'
), data_files AS (
    FROM lake_files WHERE content_code = 0
)
SELECT layer, codec, count(DISTINCT table_id) AS tables_cnt, count(file_path) AS files,
    coalesce(sum(record_count), 0)::BIGINT AS records,
    coalesce(sum(file_size_in_bytes), 0)::BIGINT AS bytes,
    round(bytes / 1048576, 1) AS size_mb, bytes / nullif(records, 0) AS bytes_per_record
FROM lake_tables LEFT JOIN codecs USING (table_id) LEFT JOIN data_files USING (table_id)
GROUP BY layer, codec
