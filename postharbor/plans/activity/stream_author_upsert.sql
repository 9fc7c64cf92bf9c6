SELECT user_id, last(author.screen_name ORDER BY seq) AS screen_name,
       last(author.followers_count ORDER BY seq) AS followers_count,
       count(*) AS deliveries, count(DISTINCT id) AS unique_posts, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM kept_posts
WHERE user_id IS NOT NULL
GROUP BY user_id
