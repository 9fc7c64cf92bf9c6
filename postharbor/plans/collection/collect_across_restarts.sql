SELECT session_id, count(*) FILTER (is_post AND tracked) AS session_received,
       ((SELECT coalesce(sum(n), 0) FROM settled_ledger) + sum(session_received) OVER (ORDER BY session_id))::BIGINT
           AS total_received
FROM parsed_messages
GROUP BY session_id
