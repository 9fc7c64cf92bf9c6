SELECT count(*) AS unique_stored FROM stored_docs WHERE regexp_full_match(doc_id, '[0-9]+')
