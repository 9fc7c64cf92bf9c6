SELECT id::VARCHAR AS doc_id, text, minute
FROM landed_messages
WHERE NOT excluded
QUALIFY row_number() OVER (PARTITION BY id ORDER BY minute DESC, seq DESC) = 1
