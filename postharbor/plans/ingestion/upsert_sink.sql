SELECT id, seq, user_id, text FROM kept_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
