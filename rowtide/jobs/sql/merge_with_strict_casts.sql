-- Every column of orders is sent as an integer, and is bad outside its bounds.
WITH changes AS (
    SELECT * FROM envelopes WHERE topic = 'hub1.shop.dbo.orders' AND op IN ('c', 'u', 'd')
),
sent AS (
    SELECT partition_no, offset_no, bounds.*,
        unnest([(new->name)::VARCHAR, if(name = 'id', (old->name)::VARCHAR, NULL)]) AS spelled
    FROM changes, (VALUES (1, 'id', -9223372036854775808, 9223372036854775807),
                          (2, 'order_date', -719162, 2932896),
                          (3, 'purchaser', -9223372036854775808, 9223372036854775807),
                          (4, 'quantity', -2147483648, 2147483647),
                          (5, 'product_id', -9223372036854775808, 9223372036854775807)
                  ) bounds(place, name, low, high)
),
rejected AS (
    SELECT partition_no, offset_no, string_agg(name, ',' ORDER BY place) AS bad_columns
    FROM (
        SELECT DISTINCT partition_no, offset_no, place, name FROM sent
        WHERE spelled <> 'null'
            AND (TRY_CAST(regexp_extract(spelled, '^-?[0-9]+$') AS BIGINT) BETWEEN low AND high)
                IS NOT TRUE
    )
    GROUP BY ALL
),
newest AS (
    SELECT * FROM order_events ANTI JOIN rejected USING (partition_no, offset_no)
    WHERE op <> 'r'
    QUALIFY merge_no = max(merge_no) OVER (PARTITION BY id)
)
SELECT 'target' AS kind, t.* FROM brz_orders t ANTI JOIN newest USING (id)
UNION ALL BY NAME
SELECT 'target' AS kind, c.id, c.order_date, c.purchaser, c.quantity, c.product_id
FROM newest c LEFT JOIN brz_orders USING (id)
WHERE op <> 'd'
UNION ALL BY NAME
SELECT 'rejected' AS kind, * FROM rejected
