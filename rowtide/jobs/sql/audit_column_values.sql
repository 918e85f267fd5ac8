WITH cells AS (
    SELECT topic, source_ts_ms, column_name, is_nullable, column_size,
        lower(split_part(type_name, ' ', 1)) AS kind,
        json_type(new->column_name) AS form,
        new->>column_name AS text,
        if(form IN ('BIGINT', 'UBIGINT'), TRY_CAST(text AS BIGINT), NULL) AS number,
        if(form = 'VARCHAR', try(from_base64(text)), NULL) AS bytes
    FROM log_events
    JOIN (SELECT topic, source_columns.* EXCLUDE (table_name)
          FROM listed_tables JOIN source_columns USING (db_name, schema_name, table_name))
        USING (topic)
    WHERE op <> 'd' AND new IS NOT NULL
),
judged AS (
    -- Null for text, which is never bad.
    SELECT *,
        CASE kind
            WHEN 'bigint' THEN number IS NOT NULL
            WHEN 'int' THEN TRY_CAST(number AS INTEGER) IS NOT NULL
            WHEN 'smallint' THEN TRY_CAST(number AS SMALLINT) IS NOT NULL
            WHEN 'tinyint' THEN TRY_CAST(number AS UTINYINT) IS NOT NULL
            WHEN 'bit' THEN form IS NOT DISTINCT FROM 'BOOLEAN'
            WHEN 'float' THEN (form IN ('BIGINT', 'UBIGINT', 'DOUBLE')) IS TRUE
            WHEN 'real' THEN (form IN ('BIGINT', 'UBIGINT', 'DOUBLE')) IS TRUE
            WHEN 'money' THEN (octet_length(bytes) BETWEEN 1 AND 8) IS TRUE
            WHEN 'varbinary' THEN bytes IS NOT NULL
            WHEN 'date' THEN (number BETWEEN -719162 AND 2932896) IS TRUE
            WHEN 'time' THEN (number BETWEEN 0 AND 86399999) IS TRUE
            WHEN 'datetime' THEN (number BETWEEN -62135596800000 AND 253402300799999) IS TRUE
            WHEN 'datetime2' THEN (number BETWEEN -62135596800000000 AND 253402300799999999) IS TRUE
            WHEN 'datetimeoffset' THEN
                TRY_CAST(regexp_extract(text, '^.+T.+(Z|[+-][0-9:]+)$') AS TIMESTAMPTZ) IS NOT NULL
        END AS is_valid
    FROM cells
)
SELECT topic, column_name,
    CASE WHEN text IS NULL THEN if(is_nullable, NULL, 'missing')
         WHEN NOT is_valid THEN 'bad'
         WHEN is_valid IS NULL AND length(text) > column_size AND column_size > 0 THEN 'overlong'
    END AS problem,
    count(*) AS records, min(source_ts_ms) AS first_ts_ms, max(source_ts_ms) AS last_ts_ms
FROM judged WHERE problem IS NOT NULL
GROUP BY ALL
