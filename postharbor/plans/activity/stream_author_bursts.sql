WITH marked AS (
    SELECT user_id, received_at,
           received_at > lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) + INTERVAL 5 MINUTE AS opens
    FROM valid_posts
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS deliveries
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY received_at) AS burst FROM marked)
GROUP BY user_id, burst
