SELECT partition_no, offset_no, id, op, source_ts_ms,
    max(source_ts_ms) OVER (
        PARTITION BY id ORDER BY epoch_us(append_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - source_ts_ms AS behind_ms
FROM customer_events WHERE op <> 'r' AND source_ts_ms IS NOT NULL
QUALIFY behind_ms > 0
