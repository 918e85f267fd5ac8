WITH counted AS (
    SELECT *, count(*) AS copies,
        sum(count(*)) OVER (PARTITION BY id) AS with_id,
        sum(count(*)) OVER (PARTITION BY email) AS with_email
    FROM brz_customers GROUP BY id, first_name, last_name, email
)
SELECT id, first_name, last_name, email, 'not_null' AS rule_name, copies FROM counted
WHERE id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
UNION ALL
SELECT id, first_name, last_name, email, 'unique_id', copies FROM counted
WHERE id IS NOT NULL AND with_id > 1
UNION ALL
SELECT id, first_name, last_name, email, 'unique_email', copies FROM counted
WHERE email IS NOT NULL AND with_email > 1
UNION ALL
SELECT id, first_name, last_name, email, 'max_length', copies FROM counted
WHERE length(first_name) > 255 OR length(last_name) > 255 OR length(email) > 255
