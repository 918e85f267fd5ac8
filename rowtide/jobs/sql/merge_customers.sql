WITH newest AS (
    SELECT * FROM customer_events WHERE op <> 'r'
    QUALIFY merge_no = max(merge_no) OVER (PARTITION BY id)
)
SELECT t.* FROM brz_customers t ANTI JOIN newest USING (id)
UNION ALL
SELECT c.id, c.first_name, c.last_name, c.email
FROM newest c LEFT JOIN brz_customers USING (id)
WHERE op <> 'd'
