WITH newest AS (
    SELECT * FROM customer_events WHERE op <> 'r'
    QUALIFY merge_no = max(merge_no) OVER (PARTITION BY id)
)
SELECT t.* FROM brz_customers t ANTI JOIN newest USING (id)
UNION ALL
SELECT id, first_name, last_name, email FROM newest WHERE op <> 'd'
