-- The well-formed records of the replicated topics with their key: id, and parcel_no for parcels.
SELECT *,
    CASE WHEN key_name = 'order_id' THEN id || ':' || parcel_no ELSE id::VARCHAR END AS key_text
FROM (
    SELECT * EXCLUDE (doc),
        coalesce(TRY_CAST(regexp_extract((old->key_name)::VARCHAR, '^-?[0-9]+$') AS BIGINT),
                 TRY_CAST(regexp_extract((new->key_name)::VARCHAR, '^-?[0-9]+$') AS BIGINT)) AS id,
        coalesce(TRY_CAST(regexp_extract((old->'parcel_no')::VARCHAR, '^-?[0-9]+$') AS SMALLINT),
                 TRY_CAST(regexp_extract((new->'parcel_no')::VARCHAR, '^-?[0-9]+$') AS SMALLINT))
            AS parcel_no
    FROM envelopes
    JOIN (VALUES ('hub1.shop.dbo.customers', 'customers', 'id'),
                 ('hub1.shop.dbo.orders', 'orders', 'id'),
                 ('hub1.shop.dbo.products', 'products', 'id'),
                 ('hub1.shop.dbo.products_on_hand', 'products_on_hand', 'product_id'),
                 ('hub1.depot.ops.parcels', 'parcels', 'order_id')
         ) replicated(topic, table_name, key_name) USING (topic)
)
