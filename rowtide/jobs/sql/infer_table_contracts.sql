SELECT topic, ordinal_no::INTEGER AS ordinal_no, entry->>'field' AS column_name,
    entry->>'type' AS wire_type, entry->>'name' AS logical_type,
    CASE (entry->'optional')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS is_optional,
    count(*) AS records, min(source_ts_ms) AS first_ts_ms, max(source_ts_ms) AS last_ts_ms
FROM (SELECT topic, source_ts_ms, unnest(described) AS entry,
          generate_subscripts(described, 1) AS ordinal_no
      FROM schema_columns)
GROUP BY ALL
