SELECT minute, len(lags) AS posts, lags[(50 * len(lags) + 99) // 100] AS p50_ms,
       lags[(95 * len(lags) + 99) // 100] AS p95_ms,
       lags[(99 * len(lags) + 99) // 100] AS p99_ms, lags[-1] AS max_ms,
       len([lag FOR lag IN lags IF lag < 0]) AS negative
FROM (
    SELECT date_trunc('minute', received_at) AS minute,
           list_sort(list(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000)::BIGINT)) AS lags
    FROM posts
    WHERE created_at IS NOT NULL AND seq IN (SELECT min(seq) FROM posts WHERE id IS NOT NULL GROUP BY id)
    GROUP BY 1
)
