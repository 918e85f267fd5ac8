WITH given AS (
    SELECT nullif(regexp_replace(COLUMNS(*), '^ +| +$', '', 'g'), '') FROM parcels_export
),
typed AS (
    SELECT g AS raw,
        TRY_CAST(regexp_extract(g.order_id, '^-?\d+$') AS BIGINT) AS order_id,
        TRY_CAST(regexp_extract(g.parcel_no, '^-?\d+$') AS SMALLINT) AS parcel_no,
        left(g.tracking_uid, 36) AS tracking_uid,
        left(g.carrier, 20) AS carrier,
        CASE WHEN lower(g.fragile) IN ('1', 'true') THEN true
             WHEN lower(g.fragile) IN ('0', 'false') THEN false END AS fragile,
        TRY_CAST(regexp_extract(g.priority, '^-?\d+$') AS UTINYINT)::SMALLINT AS priority,
        CASE WHEN regexp_full_match(g.weight_kg, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(TRY_CAST(g.weight_kg AS DOUBLE))
             THEN g.weight_kg::DOUBLE END AS weight_kg,
        TRY_CAST(regexp_extract(g.fee, '^-?\d+(\.\d+)?$') AS DECIMAL(19, 4)) AS fee,
        TRY_CAST(regexp_extract(g.ship_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS ship_date,
        try_strptime(regexp_extract(g.packed_at, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}$'),
                     '%Y-%m-%d %H:%M:%S.%g') AS packed_at,
        try_strptime(regexp_extract(g.promised_at,
                                    '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d\d:\d\d$'),
                     '%Y-%m-%d %H:%M:%S %z') AS promised_at,
        CASE WHEN regexp_full_match(g.seal, '0x([0-9a-fA-F]{2})*')
             THEN unhex(g.seal[3:]) END AS seal
    FROM given g
)
SELECT * EXCLUDE (raw),
    concat_ws(',',
        CASE WHEN raw.order_id IS NOT NULL AND order_id IS NULL THEN 'order_id' END,
        CASE WHEN raw.parcel_no IS NOT NULL AND parcel_no IS NULL THEN 'parcel_no' END,
        CASE WHEN raw.fragile IS NOT NULL AND fragile IS NULL THEN 'fragile' END,
        CASE WHEN raw.priority IS NOT NULL AND priority IS NULL THEN 'priority' END,
        CASE WHEN raw.weight_kg IS NOT NULL AND weight_kg IS NULL THEN 'weight_kg' END,
        CASE WHEN raw.fee IS NOT NULL AND fee IS NULL THEN 'fee' END,
        CASE WHEN raw.ship_date IS NOT NULL AND ship_date IS NULL THEN 'ship_date' END,
        CASE WHEN raw.packed_at IS NOT NULL AND packed_at IS NULL THEN 'packed_at' END,
        CASE WHEN raw.promised_at IS NOT NULL AND promised_at IS NULL THEN 'promised_at' END,
        CASE WHEN raw.seal IS NOT NULL AND seal IS NULL THEN 'seal' END
    ) AS bad_columns
FROM typed
