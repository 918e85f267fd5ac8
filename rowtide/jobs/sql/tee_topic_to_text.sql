SELECT sha256(coalesce(replace(replace(record_content, chr(13), ' '), chr(10), ' '), 'null'))
        AS line_sha256,
    count(*) AS occurrences
FROM records
WHERE topic = 'hub1.shop.dbo.customers'
GROUP BY ALL
