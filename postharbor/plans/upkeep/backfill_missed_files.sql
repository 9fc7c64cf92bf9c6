SELECT doc_id, file_name, text,
       CASE WHEN written_at IS NULL THEN 'inserted' WHEN written_at < closed_at THEN 'replaced' ELSE 'skipped' END
           AS action
FROM kept_lines JOIN landing_files USING (file_name) LEFT JOIN stored_docs USING (doc_id)
WHERE committed_at IS NULL AND file_name < (SELECT max(file_name) FROM landing_files WHERE committed_at IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY file_name DESC, line_no DESC) = 1
