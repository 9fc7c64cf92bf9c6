SELECT session_id, count(*) FILTER (id IS NOT NULL AND text IS NOT NULL) AS received,
       count(*) FILTER (seq IN (SELECT seq FROM kept_posts)) AS kept,
       count(*) FILTER (seq IN (SELECT max(seq) FROM kept_posts GROUP BY id)) AS stored
FROM posts
GROUP BY session_id
