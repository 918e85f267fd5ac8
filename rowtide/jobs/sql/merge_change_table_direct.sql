WITH newest AS (
    SELECT * FROM change_rows WHERE op_code IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY commit_lsn DESC, change_lsn DESC, command_id DESC, op_code DESC
    ) = 1
)
SELECT t.* FROM brz_customers t ANTI JOIN newest USING (id)
UNION ALL
SELECT c.id, c.first_name, c.last_name, c.email
FROM newest c LEFT JOIN brz_customers USING (id)
WHERE op_code <> 1
