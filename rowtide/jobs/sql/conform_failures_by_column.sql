SELECT column_name, count(*) AS failures
FROM (SELECT unnest(string_split(bad_columns, ',')) AS column_name
      FROM cast_export WHERE bad_columns <> '')
GROUP BY ALL
