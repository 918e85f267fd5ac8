WITH stored AS (
    SELECT db_name, commit_lsn AS stored_commit_lsn, change_lsn AS stored_change_lsn
    FROM connector_offsets WHERE server_name = 'hub1'
    QUALIFY row_number() OVER (PARTITION BY db_name
        ORDER BY stored_at DESC, commit_lsn DESC NULLS LAST, change_lsn DESC NULLS LAST) = 1
),
changes AS (
    SELECT payload->>'$.source.db' AS db_name, commit_lsn, change_lsn FROM envelopes
    WHERE op IN ('c', 'u', 'd') AND (payload->>'$.source.name') = 'hub1'
        AND db_name IS NOT NULL AND commit_lsn IS NOT NULL
)
SELECT db_name, max(commit_lsn) AS top_commit_lsn,
    last(change_lsn ORDER BY commit_lsn, change_lsn NULLS FIRST) AS top_change_lsn,
    stored_commit_lsn, stored_change_lsn,
    count(*) FILTER (
        stored_commit_lsn IS NULL OR commit_lsn > stored_commit_lsn
        OR (commit_lsn = stored_commit_lsn AND change_lsn IS NOT NULL
            AND (stored_change_lsn IS NULL OR change_lsn > stored_change_lsn))
    ) AS records_beyond
FROM changes LEFT JOIN stored USING (db_name)
GROUP BY ALL
