WITH RECURSIVE holdings AS (
    SELECT id AS node,
        translate(regexp_replace(unnest([email, old_email]), '^ +| +$', '', 'g'),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM customer_events
),
spokes AS (
    SELECT DISTINCT node, min(node) OVER (PARTITION BY token) AS hub
    FROM holdings WHERE token <> ''
),
edges AS (SELECT node AS a, hub AS b FROM spokes UNION SELECT hub, node FROM spokes),
-- Every node takes over the least label of its neighbours until none changes.
labelled(node, label) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM holdings
    UNION ALL
    SELECT b, min(changed.label)
    FROM labelled changed
    JOIN edges ON a = changed.node
    JOIN recurring.labelled known ON known.node = b
    WHERE changed.label < known.label
    GROUP BY b
)
SELECT node AS id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM labelled
