SELECT seq, id, lag(seq) OVER deliveries AS previous_seq,
       CASE WHEN previous_seq IS NULL THEN 'insert' WHEN lag(content) OVER deliveries = content THEN 'unchanged'
           ELSE 'update' END AS change
FROM (
    SELECT seq, id, to_json(struct_pack(
        created_at, text, full_text, lang, source, user_id, author, in_reply_to_id, retweet_of_id, retweet_of_user_id,
        retweet_count, hashtags
    ))::VARCHAR AS content
    FROM kept_posts
)
WINDOW deliveries AS (PARTITION BY id ORDER BY seq)
