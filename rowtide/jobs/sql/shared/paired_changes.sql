-- One row per delete, insert and complete update of the change table.
SELECT start_lsn, commit_lsn, change_lsn, command_id, 'd' AS op, id,
    first_name AS before_first_name, last_name AS before_last_name, email AS before_email,
    NULL::VARCHAR AS after_first_name, NULL::VARCHAR AS after_last_name,
    NULL::VARCHAR AS after_email
FROM change_rows WHERE op_code = 1
UNION ALL
SELECT start_lsn, commit_lsn, change_lsn, command_id, 'c', id,
    NULL, NULL, NULL, first_name, last_name, email
FROM change_rows WHERE op_code = 2
UNION ALL
SELECT b.start_lsn, commit_lsn, change_lsn, command_id, 'u', b.id,
    b.first_name, b.last_name, b.email, a.first_name, a.last_name, a.email
FROM change_rows b JOIN change_rows a USING (commit_lsn, change_lsn, command_id)
WHERE b.op_code = 3 AND a.op_code = 4
