SELECT topic, partition_no, offset_no, upper(schema_name) || '_' || table_name AS landing_table,
    record_key, strlen(record_content) AS content_bytes
FROM records LEFT JOIN listed_tables USING (topic)
