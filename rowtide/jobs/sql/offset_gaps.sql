SELECT topic, partition_no,
    lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) + 1 AS first_missing,
    offset_no - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    append_time AS resumed_at
FROM records
QUALIFY missing > 0
