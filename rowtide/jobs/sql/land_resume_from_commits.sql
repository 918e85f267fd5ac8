SELECT topic, partition_no, start_offset,
    count(*) FILTER (is_pending) AS records_landed,
    min(offset_no) FILTER (is_pending) AS first_offset,
    max(offset_no) FILTER (is_pending) AS last_offset,
    coalesce(last_offset + 1, start_offset) AS next_offset
FROM start_offsets
GROUP BY topic, partition_no, start_offset
