SELECT doc_id,
       CASE WHEN written.line IS NULL THEN 'untouched' WHEN stored.doc IS NULL THEN 'inserted' ELSE 'replaced' END
           AS action,
       coalesce(written.text, stored.text) AS text
FROM winning_lines written FULL JOIN parsed_docs stored USING (doc_id)
