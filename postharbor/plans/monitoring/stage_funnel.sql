SELECT date_trunc('minute', received_at) AS minute, count(*) AS messages, count(*) FILTER (is_post) AS posts,
       count(*) FILTER (is_post AND tracked) AS landed, count(*) FILTER (is_post AND tracked AND NOT excluded) AS kept,
       count(*) FILTER (seq IN (SELECT min(seq) FROM landed_messages WHERE NOT excluded GROUP BY id)) AS new_ids
FROM parsed_messages
GROUP BY 1
