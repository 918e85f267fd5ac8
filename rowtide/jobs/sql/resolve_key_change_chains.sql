WITH RECURSIVE links AS (
    SELECT d.id AS old_id, c.id AS new_id
    FROM customer_events d JOIN customer_events c USING (commit_lsn, change_lsn)
    WHERE d.op = 'd' AND c.op = 'c' AND d.id <> c.id
    QUALIFY row_number() OVER (
        PARTITION BY d.id ORDER BY commit_lsn DESC, change_lsn DESC, c.id DESC
    ) = 1
),
-- Walking back from the ends of the chains never enters a cycle.
ended AS (
    SELECT old_id, new_id AS final_id, 1::BIGINT AS hops
    FROM links WHERE new_id NOT IN (SELECT old_id FROM links)
    UNION ALL
    SELECT links.old_id, final_id, hops + 1 FROM ended JOIN links ON new_id = ended.old_id
)
SELECT old_id, final_id, hops FROM links LEFT JOIN ended USING (old_id)
