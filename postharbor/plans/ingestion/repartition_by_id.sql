SELECT id, count(*) AS deliveries, 1::BIGINT AS shards FROM posts GROUP BY id
