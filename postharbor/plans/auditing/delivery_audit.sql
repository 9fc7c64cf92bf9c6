SELECT file_name, line_no, CASE WHEN landed.is_post THEN landed.id END AS post_id,
       CASE WHEN NOT landed.is_post THEN 'invalid' WHEN landed.excluded THEN 'excluded'
            WHEN winner.doc_id IS NULL THEN 'superseded' WHEN stored.doc_id IS NULL THEN 'missing'
            WHEN stored.text = landed.text THEN 'stored' ELSE 'stale' END AS outcome
FROM parsed_lines landed
LEFT JOIN winning_lines winner USING (file_name, line_no)
LEFT JOIN parsed_docs stored ON stored.doc_id = winner.doc_id
