SELECT topic,
    count(DISTINCT partition_no) FILTER (is_pending) AS partitions_behind,
    count(*) FILTER (is_pending) AS pending_records,
    coalesce(sum(strlen(record_content)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
    min(append_time) FILTER (is_pending) AS oldest_pending,
    coalesce((epoch_us(max(max(append_time)) OVER ()) - epoch_us(oldest_pending)) // 1000, 0)
        AS behind_ms
FROM start_offsets GROUP BY topic
