-- Each broker record once, and how often its row occurs.
SELECT *, count(*) AS copies FROM topic_records GROUP BY ALL
