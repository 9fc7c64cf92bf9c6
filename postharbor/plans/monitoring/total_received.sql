SELECT coalesce(sum(n), 0)::BIGINT AS total_received FROM all_counts
