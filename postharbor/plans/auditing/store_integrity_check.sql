SELECT doc_id, written_at,
       CASE WHEN NOT regexp_full_match(doc_id, '[0-9]+') THEN 'foreign_key' WHEN obj IS NULL THEN 'unreadable'
            WHEN id::VARCHAR IS DISTINCT FROM doc_id THEN 'id_mismatch' WHEN text IS NULL THEN 'no_text'
            WHEN excluded THEN 'has_keyword' END AS problem
FROM parsed_docs
WHERE problem IS NOT NULL
