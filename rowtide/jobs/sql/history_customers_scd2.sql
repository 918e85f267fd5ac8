WITH turns AS (
    SELECT * FROM customer_events
    WINDOW w AS (PARTITION BY id ORDER BY log_no)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER w = 'd'
        OR first_name IS DISTINCT FROM lag(first_name) OVER w
        OR last_name IS DISTINCT FROM lag(last_name) OVER w
        OR email IS DISTINCT FROM lag(email) OVER w
)
SELECT id, count(*) FILTER (op <> 'd') OVER w AS version_no, first_name, last_name, email,
    source_ts_ms AS valid_from_ms, lead(source_ts_ms) OVER w AS valid_to_ms,
    lead(op) OVER w IS NULL AS is_current
FROM turns
WINDOW w AS (PARTITION BY id ORDER BY log_no)
QUALIFY op <> 'd'
