WITH stored AS (
    SELECT coalesce(commit_lsn, '') AS commit_lsn, coalesce(change_lsn, '') AS change_lsn
    FROM connector_offsets WHERE server_name = 'hub1' AND db_name = 'shop'
    ORDER BY stored_at DESC, 1 DESC, 2 DESC LIMIT 1
)
SELECT commit_lsn, change_lsn, command_id, op, id,
    after_first_name AS first_name, after_last_name AS last_name, after_email AS email
FROM paired_changes p
WHERE NOT EXISTS (
    SELECT 1 FROM stored s
    WHERE s.commit_lsn > p.commit_lsn
       OR (s.commit_lsn = p.commit_lsn AND s.change_lsn >= p.change_lsn)
)
