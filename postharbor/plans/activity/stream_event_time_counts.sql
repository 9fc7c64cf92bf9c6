SELECT minute, count(*) FILTER (received_at < minute + INTERVAL 11 MINUTE) AS on_time,
       count(*) FILTER (received_at >= minute + INTERVAL 11 MINUTE) AS late
FROM (
    SELECT date_trunc('minute', created_at) AS minute, received_at
    FROM valid_posts
    WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
GROUP BY minute
