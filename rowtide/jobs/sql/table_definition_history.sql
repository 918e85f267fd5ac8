WITH entries AS (
    SELECT source_ts_ms AS valid_from_ms, partition_no, offset_no,
        unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, json_extract(payload, '$.tableChanges[*]') AS listed FROM envelopes)
    WHERE topic = 'hub1' AND source_ts_ms IS NOT NULL
),
announced AS (
    SELECT entry->>'id' AS table_id, valid_from_ms, entry->>'type' AS change_type,
        list_sort(list_distinct(json_extract_string(entry, '$.columns[*].name'))) AS names
    FROM entries
    WHERE table_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_id, valid_from_ms ORDER BY partition_no DESC, offset_no DESC, place DESC)
),
periods AS (
    SELECT *, lead(valid_from_ms) OVER in_time AS valid_to_ms,
        coalesce(lag(names) OVER in_time, []) AS earlier
    FROM announced
    WINDOW in_time AS (PARTITION BY table_id ORDER BY valid_from_ms)
),
images AS (
    SELECT topic, source_ts_ms, list_sort(list_distinct(json_keys(new))) AS sent
    FROM envelopes WHERE new IS NOT NULL
)
SELECT table_id, valid_from_ms, valid_to_ms, change_type,
    coalesce(array_to_string(list_filter(names, lambda n: n NOT IN earlier), ','), '')
        AS added_columns,
    coalesce(array_to_string(list_filter(earlier, lambda n: n NOT IN names), ','), '')
        AS dropped_columns,
    count(sent) AS records,
    count(*) FILTER (sent <> names) AS misfits
FROM periods
LEFT JOIN images ON topic = 'hub1.' || table_id AND source_ts_ms >= valid_from_ms
    AND (valid_to_ms IS NULL OR source_ts_ms < valid_to_ms)
GROUP BY ALL
