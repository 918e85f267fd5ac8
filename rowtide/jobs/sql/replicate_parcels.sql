SELECT id AS order_id, parcel_no, tracking_uid, left(carrier, 20) AS carrier, fragile, priority,
    weight_kg, fee, ship_date, packed_at, scanned_at, promised_at, pickup_time, seal, manifest
FROM parcel_events
QUALIFY op <> 'd'
    AND row_number() OVER (PARTITION BY key_text ORDER BY op <> 'r' DESC, merge_no DESC) = 1
