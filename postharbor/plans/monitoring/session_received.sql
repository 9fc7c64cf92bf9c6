SELECT session_id, sum(n)::BIGINT AS session_received FROM all_counts GROUP BY session_id
