-- The well-formed records with their header. An integer is read only from a JSON integer.
SELECT *,
    payload->>'op' AS op,
    CASE WHEN json_type(payload->'before') = 'OBJECT' THEN payload->'before' END AS old,
    CASE WHEN json_type(payload->'after') = 'OBJECT' THEN payload->'after' END AS new,
    TRY_CAST(regexp_extract((payload->'ts_ms')::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        AS processed_ts_ms,
    TRY_CAST(regexp_extract((payload->'$.source.ts_ms')::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        AS source_ts_ms,
    payload->>'$.source.commit_lsn' AS commit_lsn,
    payload->>'$.source.change_lsn' AS change_lsn,
    TRY_CAST(regexp_extract((payload->'$.source.event_serial_no')::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        AS event_serial_no
FROM (
    SELECT * EXCLUDE (record_content), doc->'payload' AS payload
    FROM (SELECT *, CASE WHEN json_valid(record_content) THEN record_content::JSON END AS doc
          FROM records)
    WHERE json_type(doc) = 'OBJECT'
)
