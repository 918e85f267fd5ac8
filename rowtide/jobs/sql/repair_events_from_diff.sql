SELECT DISTINCT id, CASE WHEN t.id IS NULL THEN 'c' WHEN s.id IS NULL THEN 'd' ELSE 'u' END AS op,
    s.order_date, s.purchaser, s.quantity, s.product_id
FROM src_orders s FULL JOIN brz_orders t USING (id)
WHERE id IS NOT NULL
    AND (s.id IS NULL OR t.id IS NULL
            OR t.order_date IS DISTINCT FROM s.order_date
            OR t.purchaser IS DISTINCT FROM s.purchaser
            OR t.quantity IS DISTINCT FROM s.quantity
            OR t.product_id IS DISTINCT FROM s.product_id)
