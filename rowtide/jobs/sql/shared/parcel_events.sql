-- Dates and times outside the years 1 to 9999 are bad, and so are instants without a zone.
SELECT * EXCLUDE (fee_hex, ship_day, packed_ms, scanned_us, pickup_ms),
    new->>'tracking_uid' AS tracking_uid,
    new->>'carrier' AS carrier,
    CASE (new->'fragile')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS fragile,
    TRY_CAST(regexp_extract((new->'priority')::VARCHAR, '^-?[0-9]+$') AS UTINYINT)::SMALLINT
        AS priority,
    TRY_CAST((new->'weight_kg')::VARCHAR AS DOUBLE) AS weight_kg,
    ((TRY_CAST('0x' || fee_hex AS UBIGINT)::HUGEINT
        - CASE WHEN fee_hex >= '8' THEN 1::HUGEINT << (4 * length(fee_hex)) ELSE 0 END
     )::DECIMAL(24, 0) * 0.0001)::DECIMAL(19, 4) AS fee,
    DATE '1970-01-01' + if(ship_day BETWEEN -719162 AND 2932896, ship_day, NULL) AS ship_date,
    epoch_ms(if(packed_ms BETWEEN -62135596800000 AND 253402300799999, packed_ms, NULL))
        AS packed_at,
    make_timestamp(
        if(scanned_us BETWEEN -62135596800000000 AND 253402300799999999, scanned_us, NULL)
    ) AS scanned_at,
    TRY_CAST(regexp_extract(new->>'promised_at', '^.+T.+(Z|[+-][0-9:]+)$') AS TIMESTAMPTZ)
        AS promised_at,
    strftime(epoch_ms(if(pickup_ms BETWEEN 0 AND 86399999, pickup_ms, NULL)), '%H:%M:%S.%g')
        AS pickup_time,
    if(json_type(new->'seal') = 'VARCHAR', try(from_base64(new->>'seal')), NULL) AS seal,
    new->>'manifest' AS manifest
FROM (
    SELECT *,
        if(json_type(new->'fee') = 'VARCHAR', hex(try(from_base64(new->>'fee'))), NULL) AS fee_hex,
        TRY_CAST(regexp_extract((new->'ship_date')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS ship_day,
        TRY_CAST(regexp_extract((new->'packed_at')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS packed_ms,
        TRY_CAST(regexp_extract((new->'scanned_at')::VARCHAR, '^-?[0-9]+$') AS BIGINT)
            AS scanned_us,
        TRY_CAST(regexp_extract((new->'pickup_time')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS pickup_ms
    FROM log_events
    WHERE table_name = 'parcels'
)
