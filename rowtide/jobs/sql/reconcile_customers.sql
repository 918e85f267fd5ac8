WITH held AS (
    SELECT id, count(*) AS target_rows,
        min(first_name) AS first_name, min(last_name) AS last_name, min(email) AS email
    FROM brz_customers GROUP BY id
),
compared AS (
    SELECT id, s.id IS NOT NULL AS in_source, coalesce(target_rows, 0) AS target_rows,
        concat_ws(',',
            CASE WHEN s.first_name IS DISTINCT FROM t.first_name THEN 'first_name' END,
            CASE WHEN s.last_name IS DISTINCT FROM t.last_name THEN 'last_name' END,
            CASE WHEN s.email IS DISTINCT FROM t.email THEN 'email' END) AS differing
    FROM src_customers s FULL JOIN held t USING (id)
)
SELECT id,
    CASE WHEN target_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'extra'
         WHEN target_rows > 1 THEN 'repeated' WHEN differing <> '' THEN 'different' END AS status,
    target_rows,
    CASE WHEN status = 'different' THEN differing END AS differing_columns
FROM compared WHERE status IS NOT NULL
