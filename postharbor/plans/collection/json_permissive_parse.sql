SELECT seq, coalesce(status, 'blank') AS status,
       CASE WHEN status = 'post' THEN id END AS id, CASE WHEN status = 'post' THEN text END AS text,
       CASE WHEN status = 'post' THEN user_id END AS user_id, CASE WHEN status = 'post' THEN lang END AS lang
FROM parsed_messages
