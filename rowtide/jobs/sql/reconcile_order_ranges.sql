WITH sides AS (
    SELECT *, 'source' AS side FROM src_orders
    UNION ALL SELECT *, 'target' FROM brz_orders
    UNION ALL SELECT *, 'unmatched' FROM (FROM src_orders EXCEPT ALL FROM brz_orders)
    UNION ALL SELECT *, 'unmatched' FROM (FROM brz_orders EXCEPT ALL FROM src_orders)
)
SELECT id - (id % 50 + 50) % 50 AS range_start,
    count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'target') AS target_rows,
    coalesce(sum(quantity) FILTER (side = 'source'), 0)::BIGINT AS source_quantity,
    coalesce(sum(quantity) FILTER (side = 'target'), 0)::BIGINT AS target_quantity,
    count(*) FILTER (side = 'unmatched') = 0 AS in_sync
FROM sides WHERE id IS NOT NULL
GROUP BY 1
