SELECT commit_lsn, change_lsn, command_id, op_code, lower(hex(update_mask)) AS mask_hex,
    id, first_name, last_name, email
FROM change_rows
WHERE commit_lsn BETWEEN '00000380:00000000:0000' AND '00000480:00000000:0000'
