-- Each record with its partition's last committed offset.
SELECT *, start_offset IS NULL OR offset_no >= start_offset AS is_pending
FROM records
LEFT JOIN (
    SELECT topic, partition_no, last(next_offset ORDER BY committed_at, next_offset) AS start_offset
    FROM sink_commits GROUP BY ALL
) USING (topic, partition_no)
