SELECT topic, commit_day, len(lags) AS records, lags[1] AS min_lag_ms, lags[-1] AS max_lag_ms,
    list_avg(lags) AS mean_lag_ms,
    lags[(50 * len(lags) + 99) // 100] AS p50_lag_ms,
    lags[(95 * len(lags) + 99) // 100] AS p95_lag_ms,
    lags[(99 * len(lags) + 99) // 100] AS p99_lag_ms
FROM (
    SELECT topic, epoch_ms(source_ts_ms)::DATE AS commit_day,
        list_sort(list(processed_ts_ms - source_ts_ms)) AS lags
    FROM envelopes
    WHERE op IN ('c', 'u', 'd') AND source_ts_ms IS NOT NULL AND processed_ts_ms IS NOT NULL
    GROUP BY ALL
)
