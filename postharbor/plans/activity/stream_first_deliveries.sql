SELECT id, seq, received_at, text FROM kept_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
