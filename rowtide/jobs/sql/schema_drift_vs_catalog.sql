WITH sent AS (
    SELECT topic, entry->>'field' AS column_name, bool_or(recency = 1) AS is_current,
        min(source_ts_ms) AS first_ts_ms, max(source_ts_ms) AS last_ts_ms
    FROM (SELECT topic, source_ts_ms, unnest(described) AS entry,
              row_number() OVER (PARTITION BY topic
                  ORDER BY source_ts_ms DESC, partition_no DESC, offset_no DESC) AS recency
          FROM schema_columns)
    GROUP BY ALL
),
declared AS (
    SELECT DISTINCT concat_ws('.', 'hub1', db_name, schema_name, table_name) AS topic, column_name,
        true AS is_declared
    FROM source_columns
)
SELECT topic, column_name, if(is_current, 'added', 'dropped') AS drift, first_ts_ms, last_ts_ms
FROM sent FULL JOIN declared USING (topic, column_name)
WHERE coalesce(is_current, false) <> coalesce(is_declared, false) AND column_name IS NOT NULL
    AND topic IN (SELECT topic FROM declared) AND topic IN (SELECT topic FROM schema_columns)
