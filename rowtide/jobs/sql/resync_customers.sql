WITH timed AS (
    SELECT * FROM keyed_records WHERE table_name = 'customers' AND source_ts_ms IS NOT NULL
)
SELECT DISTINCT id,
    new->>'first_name' AS first_name, new->>'last_name' AS last_name, new->>'email' AS email
FROM timed
JOIN (SELECT id, max(source_ts_ms) AS source_ts_ms FROM timed GROUP BY id) USING (id, source_ts_ms)
