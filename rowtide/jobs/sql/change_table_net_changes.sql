WITH placed AS (
    SELECT *,
        row_number() OVER by_position AS place,
        first_value(op_code) OVER by_position AS first_code,
        count(*) OVER (PARTITION BY id) AS rows_folded
    FROM change_rows WHERE op_code BETWEEN 1 AND 4
    WINDOW by_position AS (PARTITION BY id ORDER BY commit_lsn, change_lsn, command_id, op_code)
)
SELECT id, CASE WHEN first_code = 2 THEN 'c' WHEN op_code = 1 THEN 'd' ELSE 'u' END AS net_op,
    first_name, last_name, email, commit_lsn AS last_commit_lsn, rows_folded
FROM placed
WHERE place = rows_folded AND NOT (first_code = 2 AND op_code = 1)
