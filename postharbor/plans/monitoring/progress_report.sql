SELECT coalesce(sum(n), 0)::BIGINT AS total_received,
       (SELECT count(*) FROM stored_docs WHERE regexp_full_match(doc_id, '[0-9]+')) AS unique_stored,
       coalesce(sum(n) FILTER (
           session_id = (SELECT session_id FROM collector_sessions ORDER BY started_at DESC, session_id DESC LIMIT 1)
       ), 0)::BIGINT AS session_received
FROM all_counts
