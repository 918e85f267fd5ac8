SELECT upper(schema_name) || '_' || table_name AS landing_table, topic, partition_no,
    count(*) AS records, min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM records JOIN listed_tables USING (topic)
GROUP BY ALL
