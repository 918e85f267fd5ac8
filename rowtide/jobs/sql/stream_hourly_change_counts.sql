SELECT topic, date_trunc('hour', epoch_ms(source_ts_ms)) AS hour_start,
    sum(if(op = 'r', copies, 0))::BIGINT AS snapshot_rows,
    sum(if(op = 'c', copies, 0))::BIGINT AS creates,
    sum(if(op = 'u', copies, 0))::BIGINT AS updates,
    sum(if(op = 'd', copies, 0))::BIGINT AS deletes,
    max(append_time) AS last_arrival
FROM envelopes WHERE op IN ('r', 'c', 'u', 'd') AND source_ts_ms IS NOT NULL
GROUP BY ALL
