SELECT id, seq, text, final_seq, text <> final_text AS text_changed
FROM kept_posts
JOIN (SELECT id, max(seq) AS final_seq, arg_max(text, seq) AS final_text FROM kept_posts GROUP BY id) USING (id)
WHERE received_at < TIMESTAMPTZ '2024-03-10 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
