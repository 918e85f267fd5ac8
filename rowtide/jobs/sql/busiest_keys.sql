SELECT topic,
    (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, record_key))::INTEGER AS rank_no,
    record_key, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
    count(DISTINCT partition_no) AS partitions_used
FROM records WHERE record_key IS NOT NULL
GROUP BY topic, record_key
QUALIFY rank_no <= 20
