WITH created AS (
    SELECT id AS order_id, source_ts_ms AS created_ms, purchaser
    FROM order_events WHERE op = 'c' AND source_ts_ms IS NOT NULL
    QUALIFY log_no = min(log_no) OVER (PARTITION BY id)
),
states AS (
    SELECT id, source_ts_ms, op, last_name, email
    FROM customer_events WHERE source_ts_ms IS NOT NULL
    QUALIFY log_no = max(log_no) OVER (PARTITION BY id, source_ts_ms)
)
SELECT created.*,
    if(op <> 'd', source_ts_ms, NULL) AS customer_version_ms,
    if(op <> 'd', last_name, NULL) AS last_name,
    if(op <> 'd', email, NULL) AS email
FROM created ASOF LEFT JOIN states ON purchaser = id AND created_ms >= source_ts_ms
