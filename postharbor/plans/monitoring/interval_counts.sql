SELECT time_bucket(INTERVAL 30 SECOND, received_at) AS window_start, count(*) AS received FROM valid_posts GROUP BY 1
