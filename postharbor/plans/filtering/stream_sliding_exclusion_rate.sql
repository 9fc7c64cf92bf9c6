SELECT date_trunc('minute', received_at) - to_minutes(back) AS window_start, count(*) AS received,
       count(*) FILTER (valid_posts.excluded) AS excluded, avg(valid_posts.excluded::INT) AS excluded_share
FROM valid_posts, range(5) steps(back)
GROUP BY 1
