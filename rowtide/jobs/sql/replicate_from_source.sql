WITH events AS (
    SELECT id, first_name, last_name, email, 'r' AS op, 1743465600000 AS source_ts_ms
    FROM src_customers
    UNION ALL BY NAME
    SELECT id, after_first_name AS first_name, after_last_name AS last_name, after_email AS email,
        op, commit_lsn, change_lsn, command_id, epoch_ms(commit_time) AS source_ts_ms
    FROM paired_changes LEFT JOIN commit_times USING (start_lsn)
)
SELECT id, first_name, last_name, email, op, commit_lsn, source_ts_ms,
    count(*) OVER (PARTITION BY id) AS events_landed
FROM events
QUALIFY op <> 'd' AND 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY commit_lsn DESC NULLS LAST, change_lsn DESC, command_id DESC,
        CASE op WHEN 'u' THEN 4 WHEN 'c' THEN 2 ELSE 1 END DESC)
