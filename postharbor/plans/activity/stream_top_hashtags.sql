SELECT window_start, tag, count(DISTINCT id) AS posts,
       row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT id) DESC, tag)::INT AS rank
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, id, lower(unnest(hashtags)) AS tag
    FROM kept_posts
)
WHERE tag <> ''
GROUP BY window_start, tag
QUALIFY rank <= 10
