WITH creations AS (
    SELECT DISTINCT table_name, source_ts_ms,
        TRY_CAST(regexp_extract((new->key_name)::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS order_id,
        TRY_CAST(regexp_extract((new->'parcel_no')::VARCHAR, '^-?[0-9]+$') AS SMALLINT) AS parcel_no
    FROM log_events WHERE op = 'c'
)
SELECT DISTINCT order_id, o.source_ts_ms AS order_ts_ms, p.parcel_no,
    p.source_ts_ms - o.source_ts_ms AS wait_ms
FROM creations o JOIN creations p USING (order_id)
WHERE o.table_name = 'orders' AND p.table_name = 'parcels' AND p.parcel_no IS NOT NULL
    AND wait_ms BETWEEN 0 AND 72 * 3600000
