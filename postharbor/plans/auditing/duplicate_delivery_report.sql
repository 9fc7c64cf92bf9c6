SELECT id, count(*) AS deliveries, count(DISTINCT text) AS texts, count(DISTINCT session_id) AS sessions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM valid_posts
GROUP BY id
HAVING count(*) > 1
