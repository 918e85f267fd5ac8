WITH new_rows AS (
    SELECT *, coalesce(TRY_CAST('0x' || right(hex(update_mask), 2) AS INTEGER), 0) AS bits
    FROM change_rows WHERE op_code = 4
)
SELECT commit_lsn, change_lsn, command_id, a.id,
    concat_ws(',',
        CASE WHEN bits & 1 > 0 THEN 'id' END, CASE WHEN bits & 2 > 0 THEN 'first_name' END,
        CASE WHEN bits & 4 > 0 THEN 'last_name' END, CASE WHEN bits & 8 > 0 THEN 'email' END
    ) AS flagged,
    concat_ws(',',
        CASE WHEN a.id <> b.id THEN 'id' END,
        CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
        CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
        CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END
    ) AS changed,
    flagged = changed AS agrees
FROM new_rows a JOIN change_rows b USING (commit_lsn, change_lsn, command_id)
WHERE b.op_code = 3
