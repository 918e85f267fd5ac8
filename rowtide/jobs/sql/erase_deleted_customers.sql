WITH erased AS (
    SELECT id, source_ts_ms AS deleted_at_ms FROM customer_events
    QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op = 'd'
),
owners AS (
    SELECT coalesce(k.id, TRY_CAST(
        regexp_extract(try(r.record_key::JSON->'id')::VARCHAR, '^-?[0-9]+$') AS BIGINT)) AS id
    FROM records r LEFT JOIN keyed_records k USING (topic, partition_no, offset_no)
    WHERE topic = 'hub1.shop.dbo.customers'
)
SELECT *,
    (SELECT count(*) FROM owners o WHERE o.id = erased.id) AS records_removed,
    (SELECT count(*) FROM brz_customers t WHERE t.id = erased.id) AS target_rows_removed
FROM erased
