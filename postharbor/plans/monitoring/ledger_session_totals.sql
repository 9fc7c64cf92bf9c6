SELECT session_id, count(*) AS batches, sum(n)::BIGINT AS session_received,
       sum(sum(n)) OVER (ORDER BY session_id)::BIGINT AS total_received
FROM settled_ledger
GROUP BY session_id
