SELECT seq, id AS post_id, screen_name,
       CASE WHEN NOT tracked THEN 'off_topic' WHEN excluded THEN 'excluded' ELSE 'passed' END AS verdict,
       id IN (SELECT id FROM landed_messages WHERE NOT excluded) AS in_store
FROM parsed_messages
WHERE is_post AND screen_name IN (SELECT screen_name FROM watched_accounts)
