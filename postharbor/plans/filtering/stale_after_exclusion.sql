SELECT id, stored_seq, stored_text, max(seq) AS newest_seq, arg_max(text, seq) AS newest_text, count(*) AS dropped_since
FROM valid_posts
JOIN (SELECT id, max(seq) AS stored_seq, arg_max(text, seq) AS stored_text FROM kept_posts GROUP BY id) USING (id)
WHERE seq > stored_seq
GROUP BY id, stored_seq, stored_text
