SELECT id AS order_id, parcel_no, op, if(op = 'd', NULL, carrier) AS carrier,
    TRY_CAST(regexp_extract((payload->'$.source.pos')::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        AS source_pos,
    partition_no, offset_no
FROM parcel_events WHERE op <> 'r'
QUALIFY row_number() OVER (
    PARTITION BY id, parcel_no
    ORDER BY processed_ts_ms::HUGEINT * 100000000000000 + source_pos DESC NULLS LAST,
        commit_lsn DESC NULLS LAST, change_lsn DESC NULLS LAST, event_serial_no DESC NULLS LAST,
        partition_no DESC, offset_no DESC
) = 1
