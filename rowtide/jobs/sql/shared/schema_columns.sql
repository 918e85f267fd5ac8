-- Each record that describes its after image, with the list of column descriptions.
SELECT topic, partition_no, offset_no, source_ts_ms, json_extract(image, '$.fields[*]') AS described
FROM (
    SELECT *,
        list_filter(
            json_extract(doc, '$.schema.fields[*]'), lambda entry: (entry->>'field') = 'after'
        )[1] AS image
    FROM envelopes
)
WHERE source_ts_ms IS NOT NULL AND image IS NOT NULL
