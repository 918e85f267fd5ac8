WITH cells AS (
    SELECT topic, used, field_name, json_type(new->field_name) AS kind, new->>field_name AS text
    FROM (SELECT topic, new, count(*) OVER (PARTITION BY topic) AS used,
              unnest(json_keys(new)) AS field_name
          FROM envelopes WHERE new IS NOT NULL)
)
SELECT topic, field_name,
    count(*) FILTER (kind = 'NULL') AS "nulls",
    count(*) FILTER (kind = 'VARCHAR') AS strings,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
    count(*) FILTER (kind = 'BOOLEAN') AS booleans,
    count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS nested,
    max(used) - count(*) AS absent,
    (max(length(text)) FILTER (kind = 'VARCHAR'))::INTEGER AS max_length
FROM cells GROUP BY topic, field_name
