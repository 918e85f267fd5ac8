SELECT *, concat_ws('.', db_name, schema_name, table_name) AS table_id, 'hub1.' || table_id AS topic
FROM (
    SELECT DISTINCT
        coalesce(parts[-3], 'shop') AS db_name,
        coalesce(parts[-2], 'defaultSchema') AS schema_name,
        parts[-1] AS table_name
    FROM (SELECT string_split(table_ref, '.') AS parts FROM captured_tables)
)
