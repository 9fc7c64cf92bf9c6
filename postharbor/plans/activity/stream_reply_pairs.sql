WITH firsts AS (
    SELECT * FROM valid_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT reply.id AS reply_id, reply.in_reply_to_id AS parent_id, parent.id IS NOT NULL AS matched,
       parent.user_id AS parent_user_id,
       floor((epoch_us(reply.received_at) - epoch_us(parent.received_at)) / 1000)::BIGINT AS delay_ms
FROM firsts reply
LEFT JOIN firsts parent
    ON parent.id = reply.in_reply_to_id AND parent.id <> reply.id
    AND abs(epoch_us(reply.received_at) - epoch_us(parent.received_at)) <= 600000000
WHERE reply.in_reply_to_id IS NOT NULL
