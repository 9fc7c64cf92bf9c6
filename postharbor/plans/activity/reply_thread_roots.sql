WITH RECURSIVE threads(id, root_id, depth, root_collected) AS (
    SELECT id, coalesce(in_reply_to_id, id), (in_reply_to_id IS NOT NULL)::INT, in_reply_to_id IS NULL
    FROM last_deliveries
    WHERE in_reply_to_id IS NULL OR in_reply_to_id NOT IN (SELECT id FROM last_deliveries)
    UNION ALL
    SELECT reply.id, root_id, depth + 1, root_collected
    FROM threads JOIN last_deliveries reply ON reply.in_reply_to_id = threads.id
)
SELECT id, root_id, depth, root_collected, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM last_deliveries LEFT JOIN threads USING (id)
