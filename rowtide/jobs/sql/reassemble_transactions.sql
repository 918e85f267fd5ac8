WITH shop_changes AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY topic, id, op, commit_lsn, change_lsn, event_serial_no
        ) = 1 AS is_first_copy,
        TRY_CAST(
            regexp_extract((payload->'$.transaction.total_order')::VARCHAR, '^-?[0-9]+$') AS BIGINT
        ) AS total_order
    FROM log_events WHERE table_name <> 'parcels' AND op <> 'r' AND commit_lsn IS NOT NULL
)
SELECT commit_lsn, min(source_ts_ms) AS commit_ts_ms,
    count(*) FILTER (is_first_copy AND op = 'c') AS creates,
    count(*) FILTER (is_first_copy AND op = 'u') AS updates,
    count(*) FILTER (is_first_copy AND op = 'd') AS deletes,
    count(DISTINCT topic)::INTEGER AS tables_touched,
    max(total_order) > count(DISTINCT total_order) AS has_hole
FROM shop_changes GROUP BY commit_lsn
