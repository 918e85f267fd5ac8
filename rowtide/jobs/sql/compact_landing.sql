WITH aged AS (
    SELECT partition_no, offset_no, append_time, record_key,
        append_time >= max(append_time) OVER () - INTERVAL 48 HOURS AS is_recent
    FROM records WHERE topic = 'hub1.shop.dbo.customers'
)
SELECT * FROM aged WHERE is_recent
UNION ALL
SELECT aged.* FROM aged JOIN customer_events USING (partition_no, offset_no)
WHERE NOT is_recent
QUALIFY log_no = max(log_no) OVER (PARTITION BY id)
