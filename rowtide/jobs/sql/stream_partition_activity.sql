WITH arrivals AS (
    SELECT topic, partition_no, append_time, count(*) AS copies,
        append_time > INTERVAL 60 MINUTES
            + lag(append_time) OVER (PARTITION BY topic, partition_no ORDER BY append_time)
            AS follows_pause
    FROM topic_records GROUP BY topic, partition_no, append_time
)
SELECT topic, partition_no, min(append_time) AS started_at, max(append_time) AS ended_at,
    sum(copies)::BIGINT AS row_count
FROM (SELECT *, count(*) FILTER (follows_pause)
          OVER (PARTITION BY topic, partition_no ORDER BY append_time) AS stretch_no
      FROM arrivals)
GROUP BY topic, partition_no, stretch_no
