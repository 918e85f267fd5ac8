-- Days outside the years 1 to 9999 are bad.
SELECT * EXCLUDE (new_day, old_day),
    DATE '1970-01-01' + if(new_day BETWEEN -719162 AND 2932896, new_day, NULL) AS order_date,
    TRY_CAST(regexp_extract((new->'purchaser')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS purchaser,
    TRY_CAST(regexp_extract((new->'quantity')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS quantity,
    TRY_CAST(regexp_extract((new->'product_id')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS product_id,
    DATE '1970-01-01' + if(old_day BETWEEN -719162 AND 2932896, old_day, NULL) AS old_order_date,
    TRY_CAST(regexp_extract((old->'purchaser')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS old_purchaser,
    TRY_CAST(regexp_extract((old->'quantity')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS old_quantity,
    TRY_CAST(regexp_extract((old->'product_id')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS old_product_id
FROM (
    SELECT *,
        TRY_CAST(regexp_extract((new->'order_date')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS new_day,
        TRY_CAST(regexp_extract((old->'order_date')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS old_day
    FROM log_events
    WHERE table_name = 'orders'
)
