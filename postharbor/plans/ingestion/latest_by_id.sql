SELECT id, seq, received_at, user_id, text, retweet_count, count(*) OVER (PARTITION BY id) AS deliveries
FROM posts
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
