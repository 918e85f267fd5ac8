SELECT *,
    CASE WHEN commit_lsn <= (SELECT max(commit_lsn) FROM customer_events WHERE op <> 'r')
         THEN 'lost' ELSE 'pending' END AS status
FROM (
    SELECT commit_lsn, change_lsn,
        CASE op_code WHEN 1 THEN 'd' WHEN 2 THEN 'c' ELSE 'u' END AS op, id
    FROM change_rows WHERE op_code IN (1, 2, 4)
    EXCEPT
    SELECT commit_lsn, change_lsn, op, id FROM customer_events
)
