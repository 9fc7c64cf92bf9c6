SELECT gap_start, gap_end, last_seq, next_seq,
       floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000)::BIGINT AS gap_ms, cause
FROM (
    SELECT lag(received_at) OVER arrival AS gap_start, received_at AS gap_end, lag(seq) OVER arrival AS last_seq,
           seq AS next_seq,
           CASE WHEN lag(session_id) OVER arrival = session_id THEN 'stall' ELSE 'restart' END AS cause
    FROM posts
    WINDOW arrival AS (ORDER BY received_at, seq)
)
WHERE gap_end > gap_start + INTERVAL 30 SECOND
