SELECT request_id, post_id, doc_id IS NOT NULL AS found, doc, written_at
FROM lookup_requests LEFT JOIN stored_docs ON doc_id = post_id::VARCHAR
